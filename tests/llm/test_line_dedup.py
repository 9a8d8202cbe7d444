import random

from pyspark.sql import functions as F

from touchline.llm.line_dedup import shared_lines, without_repeats


def line(tag, n):
    return " ".join(f"{tag}{i}" for i in range(n))


def cleaned(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, n_removed_lines int")
    result = without_repeats(docs, **options)
    assert result.select("document.*").columns == docs.columns
    return [(r.document.doc_id, r.document.text, r.n_removed_lines) for r in result.collect()]


def by_brute_force(docs, min_words):
    """Marks every line inside a run of min_words that stands earlier; docs: id to lines."""
    places = [(i, [(n, l) for n, l in enumerate(lines) if l.split()]) for i, lines in sorted(docs.items())]
    runs = {}
    gone = {i: set() for i in docs}
    for i, lines in places:
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = lines[a:b]
                if sum(len(l.split()) for _, l in run) < min_words:
                    continue
                first = runs.setdefault(tuple(l for _, l in run), (i, run[0][0], run[-1][0]))
                if first != (i, run[0][0], run[-1][0]):
                    start = max(run[0][0], first[2] + 1) if first[0] == i else run[0][0]
                    gone[i] |= set(range(start, run[-1][0] + 1))
    return {i: "\n".join(l for n, l in enumerate(docs[i]) if n not in gone[i]) for i in docs}


def test_random_documents_equal_brute_force(spark):
    pick = random.Random(11)
    pool = [line(f"p{n}_", pick.randint(1, 12)) for n in range(25)] + [""]
    docs = {}
    for i in range(120):
        lines = pick.choices(pool, k=pick.randint(1, 5)) + [line(f"own{i}_", 3)]
        source = docs.get(pick.randrange(i)) if i else None
        if source:
            start = pick.randrange(len(source))
            lines += source[start : start + pick.randint(1, 6)]
        docs[i] = lines + [line(f"end{i}_", 2)]
    rows = [(i, "\n".join(lines), "x", 1) for i, lines in docs.items()]
    found = {i: text for i, text, _ in cleaned(spark, rows, min_words=15)}
    assert found == by_brute_force(docs, 15)


def test_odd_rows(spark):
    passage = line("p", 60)
    rows = [
        (None, None),
        (1, f"{passage}\nend"),
        (2, f"start\n{passage}\n"),
        (2, f"start\n{passage}\n"),
        (3, passage),
        (4, ""),
        (5, line("short", 49)),
        (6, line("short", 49)),
    ]
    found = sorted(cleaned(spark, [(*r, "x", 1) for r in rows]), key=str)
    assert found == sorted(
        [
            (None, None, 0),
            (1, f"{passage}\nend", 0),
            (2, "start\n", 1),
            (2, "start\n", 1),
            (3, "", 1),
            (4, "", 0),
            (5, line("short", 49), 0),
            (6, line("short", 49), 0),
        ],
        key=str,
    )
    assert cleaned(spark, []) == []


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = without_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan


def test_passages_that_begin_and_end_inside_lines(spark):
    shared = line("s", 10)
    head, tail = line("h", 30), line("t", 30)
    rows = [
        (1, f"{line('a', 5)} {head}\n{shared}\n{tail} {line('b', 5)}"),
        (2, f"start\n{line('c', 5)} {head}\n{shared}\n{tail} {line('d', 5)}\nend"),
        # The same line in other company, and a passage that only the second of its places has.
        (3, f"{line('e', 45)}\n{shared}\n{line('f', 45)}"),
        (4, f"{line('g', 5)} {line('e', 45).split(' ', 4)[4]}\n{shared}\n{line('k', 45)}"),
        (5, f"x\n{shared}\n{line('l', 45)}"),
    ]
    found = {i: (text, n) for i, text, n in cleaned(spark, [(*r, "x", 1) for r in rows])}
    assert found == {
        1: (rows[0][1], 0),
        2: (f"start\n{line('c', 5)}\n{line('d', 5)}\nend", 1),
        3: (rows[2][1], 0),
        4: (f"{line('g', 5)}\n{line('k', 45)}", 1),
        5: (rows[4][1], 0),
    }


def test_passages_without_a_whole_line_and_special_characters(spark):
    sentences = " ".join(f"{line(f's{n}_', 12)}." for n in range(5))
    marks = "a\uffffb \ufffe0 \ufffe1\uffff"  # characters that Unicode keeps out of texts
    rows = [
        (1, f"{line('a', 20)} {sentences} {line('b', 20)}"),
        (2, f"{marks} {sentences} {marks}\n{marks}"),
        (3, f"{line('c', 9)} {' '.join(sentences.split()[5:54])} {line('d', 9)}"),  # one word too short
        (4, " ".join(sentences.split()[5:55])),
        (5, f"{'very long ' * 20_000}end"),
    ]
    found = {i: text for i, text, _ in cleaned(spark, [(*r, "x", 1) for r in rows])}
    assert found[2] == f"{marks} {marks}\n{marks}"
    assert (found[1], found[3], found[4]) == (rows[0][1], rows[2][1], "")
    assert found[5] == rows[4][1]  # a single line, which stands nowhere else


def test_filter_on_the_cleaned_text_repeats_no_step(spark):
    docs = spark.createDataFrame([(1, line("p", 60)), (2, line("p", 60))], "doc_id long, text string")

    def steps(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all")

    result = without_repeats(docs)
    assert steps(result.where("length(document.text) > 3")) == steps(result) > 0


def test_shared_lines_are_stored_before_texts_are_shuffled(spark):
    # Words that end in a letter, as lines are also cut after some numbers.
    p, a, b, c, q = (" ".join(f"{tag}{i}x" for i in range(60)) for tag in "pabcq")
    texts = [f"{p}\n{a}", f"{p}\n{a}", f"{p}\n{b}", f"{p}\n{c}", q]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = shared_lines(docs.withColumn("hash", F.xxhash64("text")), 50)
    # Equal texts count once, and no shuffle is left to keep on disk.
    hashes = {r.hash for r in docs.where("id in (0, 2, 3)").select(F.xxhash64("text").alias("hash")).collect()}
    assert {r.hash: r.shared for r in found.collect()} == {h: [0] for h in hashes}
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_lines_of_letters_that_name_a_space_elsewhere(spark):
    # Made-up texts: "f" alone is a word, though it stands for a form feed after a backslash.
    passage = line("p", 60)
    rows = [(1, passage, "x", 1), (2, f"f\nff\n\f\n{passage} end", "x", 1)]
    assert sorted(cleaned(spark, rows))[1] == (2, "f\nff\n\f\nend", 0)


def test_only_shared_lines_and_cuts_stay_stored(spark, tmp_path):
    # The tables of single runs of words are larger than the texts.
    spark.conf.set("touchline.store.dir", str(tmp_path))
    try:
        rows = [(i, f"{line('p', 60)}\n{line(f'own{i}_', 5)}", "x", 1) for i in range(3)]
        assert sorted(n for *_, n in cleaned(spark, rows)) == [0, 1, 1]
    finally:
        spark.conf.unset("touchline.store.dir")
    assert sorted(path.name.rsplit("-", 1)[0] for path in tmp_path.iterdir()) == ["cuts", "shared-lines"]
