import os
import random

import pytest

from touchline.llm.token_counts import _Lengths, count_tokens, load_ranks, merged_length, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(MODEL)


def library_count(texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    return [len(ids) for ids in model.encode(texts, num_threads=1)]


def test_counts_equal_the_library(ranks):
    pick = random.Random(3)
    texts = ["", " ", "  ", "\n", " a", "a  b", "\t\r x\x00y", "<s> </s> <0x0A>", "日本語 😀", "▁ ▁▁x", "a" * 3000]
    texts += ["".join(pick.choices("ab  \n▁théé.x ", k=pick.randint(1, 30))) for _ in range(2000)]
    lengths = _Lengths(ranks)
    assert [count_tokens(text, lengths) for text in texts] == library_count(texts)


def test_lowest_rank_merges_first():
    # "bc" comes before "ab", so "abc" ends as a + bc.
    assert merged_length("abc", {"a": 0, "b": 0, "c": 0, "ab": 2, "bc": 1}) == 2
    assert merged_length("abab", {"a": 0, "b": 0, "ab": 1, "abab": 2}) == 1


def test_table(spark, ranks):
    rows = [(1, "one two"), (1, "one two"), (None, None), (3, "word " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in token_counts(docs, ranks).select("document.doc_id", "n_bytes", "n_tokens", "over_limit").collect()]
    expected = library_count([text or "" for _, text in rows])
    assert sorted(found, key=str) == sorted(
        [(i, len(t or ""), n, n > 4096) for (i, t), n in zip(rows, expected)], key=str
    )
    assert token_counts(docs.limit(0), ranks).count() == 0
