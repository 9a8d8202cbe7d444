"""Removing passages that repeat earlier text.

A passage is a run of at least ``min_words`` words. It counts as repeated if
the same words, in the same order, stand earlier in the corpus (documents in
order of id, words in order of place). Later copies go; the first stays. A
passage may begin and end inside a line; the rest of such a line stays.

Texts are winnowed: every line that is long enough, or else with the next one,
has a hash, two neighbours are a window, and its smaller hash is a fingerprint. Equal stretches of lines have equal windows, so
they share a fingerprint wherever they stand. Long lines are cut at the ends of
sentences and after some numbers, which brings out passages that share no whole
line. Around every
fingerprint that stands in several places, matches grow both ways, word by
word: all runs of ``min_words`` words that touch it are compared with their
first place, and neighbouring runs that match join up to the whole passage.

Documents with equal texts are compared once; the later ones go whole. Two runs
are equal if two 64-bit hashes are, of their first and of their last words.

All of it is DataFrame work: hashes, array functions, aggregates and joins.
Each place of a common passage is compared with the first one only, found by a
partial aggregate, and adaptive execution may split the places among tasks.

Odd input: lines without a word count for nothing and go only inside a removed
passage; a null or empty text stays as it is; texts of any length are compared
whole; rows equal in id and text are one document, whose copies all get the same
result; a null id sorts first; extra columns are kept whatever their names; an
empty table gives an empty result.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import WORD_PATTERN
from touchline.sources.store import written, written_for_now

DOC = ["id", "hash"]  # tells documents apart: their id and the hash of their text
RUN = ["head", "tail"]  # tells runs of words apart: the hashes of their first and last words
WHOLE = 2**31 - 1  # where a cut ends that takes all of a text
CUT = "\uffff"  # stands for a cut while a text is put together
# Long lines are cut after sentences, and after every fifth number, as tables and logs have no sentences.
LINE_ENDS = ".!?05"


def _lines(text: str) -> str:
    """Expression for the lines of ``text`` that have a word."""
    for end in LINE_ENDS:
        text = f"replace({text}, '{end} ', '{end}\\n')"
    return f"filter(split({text}, '\\n'), l -> trim(BOTH '\\t\\u000B\\u000C\\r ' FROM l) != '')"


def _words(line: str) -> str:
    """Expression for the words of ``line``."""
    for space in ("\\t", "\\u000B", "\\u000C", "\\r"):
        line = f"replace({line}, '{space}', ' ')"
    return f"array_remove(split({line}, ' '), '')"


def _first_of_equals(rows: DataFrame) -> DataFrame:
    """Per text hash the smallest id, as ``first``, and whether other ids have that text."""
    id = F.struct("id")
    return rows.groupBy("hash").agg(F.min(id).alias("first"), (F.min(id) < F.max(id)).alias("copied"))


def fingerprints(rows: DataFrame, min_words: int) -> DataFrame:
    """Per text (``hash``) its ``fingerprint`` values, and the ``lines`` each was made from."""
    enough, long = max(1, min_words // 3), max(1, min_words // 2)
    words = "octet_length(l) - octet_length(replace(l, ' ', '')) + 1"
    parts = f"transform({_lines('text')}, l -> struct(xxhash64(l) as hash, {words} as n, 1 as span))"
    found = rows.select("hash", F.expr(parts).alias("parts"))
    # Lines that are too short stand together with the next one, three or seven.
    for next in (2, 3, 5):
        joined = f"""
            zip_with(parts, slice(parts, {next}, size(parts)), (a, b) -> if(a.n >= {enough} or b is null, a,
                struct(xxhash64(a.hash, b.hash) as hash, a.n + b.n as n, a.span + b.span as span)))
        """
        found = found.withColumn("parts", F.expr(joined))
    # A window is two neighbouring parts, or one that is long by itself. One row per part, as Spark compiles steps on
    # rows. Plain explode makes Spark test the array's size before all steps, which repeats them many times over.
    lines = "if(size(parts) > 0, sequence(0, size(parts) - 1), null)"
    found = found.select("hash", "parts", F.explode_outer(F.expr(lines)).alias("line")).where("line is not null")
    part, next, last = "parts[line]", "get(parts, line + 1)", "get(parts, line - 1)"
    smallest = f"""
        {part}.n >= {long} or line = size(parts) - 1 or {part}.hash <= {next}.hash
            or (line > 0 and {last}.n < {long} and {part}.hash < {last}.hash)
    """
    return found.where(smallest).selectExpr("hash", f"{part}.hash as fingerprint", "line", f"{part}.span as span")


def shared_lines(rows: DataFrame, min_words: int) -> DataFrame:
    """Per text the lines of fingerprints that also stand elsewhere, equal texts aside."""
    # Numbers alone, as Spark would have to sort all rows for the least of a struct.
    ends = [end(name).alias(f"{end.__name__}_{name}") for name in ("hash", "line") for end in (F.min, F.max)]
    with written_for_now(fingerprints(rows, min_words), "fingerprints") as marks:
        several = marks.groupBy("fingerprint").agg(*ends).where("min_hash < max_hash or min_line < max_line")
        shared = (
            marks.join(several.select("fingerprint").hint("shuffle_hash"), "fingerprint", "left_semi")
            .select("hash", F.explode(F.sequence("line", F.col("line") + F.col("span") - 1)).alias("line"))
            .groupBy("hash")
            .agg(F.collect_set("line").alias("shared"))
        )
        # Stored, so that the shuffles behind it are deleted before those of the texts begin.
        return written(shared, "shared-lines")


def runs(rows: DataFrame, min_words: int) -> DataFrame:
    """Runs of ``min_words`` words that touch a shared line: document, first word and ``RUN``."""
    seeds = shared_lines(rows, min_words).join(_first_of_equals(rows), "hash")
    seeds = seeds.select(F.col("hash").alias("seed_hash"), F.col("first.id").alias("seed_id"), "shared")
    # The small side is hashed, so that no text has to be sorted.
    seeds = seeds.hint("shuffle_hash")
    texts = rows.join(seeds, (F.col("hash") == F.col("seed_hash")) & F.col("id").eqNullSafe(F.col("seed_id")))
    found = texts.dropDuplicates(DOC).select(
        *DOC, "shared", F.expr(f"transform({_lines('text')}, l -> {_words('l')})").alias("lines")
    )
    # In order, a shared line's number stands twice; a search per line would take too long in texts of many lines.
    found = found.withColumn("numbers", F.expr("sort_array(concat(sequence(0, size(lines) - 1), shared))"))
    twice = """
        filter(
            transform(numbers, (n, i) -> if(n = get(numbers, i - 1), null, coalesce(n = get(numbers, i + 1), false))),
            n -> n is not null)
    """
    found = found.select(
        *DOC,
        F.expr("flatten(transform(lines, l -> transform(l, w -> xxhash64(w))))").alias("words"),
        F.expr(f"flatten(zip_with(lines, {twice}, (l, n) -> array_repeat(n, size(l))))").alias("near"),
    )
    # One row per run, as Spark compiles steps on rows, but not those on the elements of an array.
    starts = f"if(size(words) >= {min_words}, sequence(0, size(words) - {min_words}), null)"
    found = found.select(*DOC, "words", "near", F.explode_outer(F.expr(starts)).alias("start"))
    # Shared lines have so many words together that a run can't reach over them between these places.
    places = [*range(0, min_words, max(1, min_words // 3)), min_words - 1]
    found = found.where(" or ".join(f"near[start + {place}]" for place in places))
    half = min_words // 2
    return found.select(
        *DOC,
        "start",
        F.expr(f"xxhash64(slice(words, start + 1, {half}))").alias("head"),
        F.expr(f"xxhash64(slice(words, start + 1 + {half}, {min_words - half}))").alias("tail"),
    )


def _passages(found: DataFrame, first_places: DataFrame, min_words: int) -> DataFrame:
    """Per document the stretches that its later runs cover, as ``cuts``."""
    place = F.struct(*DOC, "start")
    later = found.join(first_places, RUN).where(place > F.col("first"))
    apart = F.col("start") - F.col("first.start")
    overlaps = F.struct(*DOC).eqNullSafe(F.struct("first.id", "first.hash")) & (apart < min_words)
    # Of words that repeat at once, again and again, as many whole rounds stay as make a passage.
    after_first = F.col("first.start") + (F.ceil(F.lit(min_words) / apart) * apart).cast("int")
    cut = F.struct(
        F.when(overlaps, after_first).otherwise(F.col("start")).alias("from"),
        (F.col("start") + min_words).alias("to"),
        overlaps.alias("joins"),
    )
    merged = """
        aggregate(sort_array(cuts), cast(array() as array<struct<from: int, to: int>>), (done, c) ->
            if(size(done) > 0 and c.from < element_at(done, -1).to + int(c.joins),
                if(c.to > element_at(done, -1).to,
                    concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).from as from, c.to as to))),
                    done),
                concat(done, array(struct(c.from as from, c.to as to)))))
    """
    return (
        later.select(*DOC, cut.alias("cut"))
        .groupBy(*DOC)
        .agg(F.collect_list("cut").alias("cuts"))
        .withColumn("cuts", F.expr(merged))
    )


def repeated_passages(rows: DataFrame, min_words: int = 50) -> DataFrame:
    """Per document its stretches of words (``from``, ``to``) that repeat earlier text, as ``cuts``."""
    copied = _first_of_equals(rows).where("copied").select(F.col("hash").alias("first_hash"), "first")
    copies = (
        rows.select(*DOC)
        .join(copied, (F.col("hash") == F.col("first_hash")) & (F.struct("id") > F.col("first")))
        .select(*DOC, F.expr(f"array(struct(0 as from, {WHOLE} as to))").alias("cuts"))
        .distinct()
    )
    with ExitStack() as tables:
        with written_for_now(runs(rows, min_words), "runs") as found:
            # Counted first, as Spark has to sort all rows for the least of a struct.
            several = found.groupBy(*RUN).count().where("count > 1").select(*RUN)
            repeated = found.join(several.hint("shuffle_hash"), RUN, "left_semi")
            repeated = tables.enter_context(written_for_now(repeated, "repeated-runs"))
        first_places = repeated.groupBy(*RUN).agg(F.min(F.struct(*DOC, "start")).alias("first"))
        # Stored, so that the join reads plain rows on both sides and Spark can split a common run's places.
        first_places = tables.enter_context(written_for_now(first_places, "first-places"))
        return written(_passages(repeated, first_places, min_words).union(copies), "cuts")


def _escaped(text: Column) -> Column:
    """The text without ``CUT``; ``_restored`` undoes it."""
    return F.when(text.rlike("[\ufffe\uffff]"), _replaced(text, ("\ufffe", "\ufffe0"), (CUT, "\ufffe1"))).otherwise(text)


def _restored(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("\ufffe")), _replaced(text, ("\ufffe1", CUT), ("\ufffe0", "\ufffe"))).otherwise(text)


def _replaced(text: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _remaining_lines(joined: DataFrame) -> DataFrame:
    """Adds ``remaining``: the lines of ``text`` without its ``cuts``, null where nothing is cut.

    A line that is cut whole goes; of any other, what stands beside the cut stays.
    """
    # Each word with the space before it, then the space at the end.
    words = r"regexp_extract_all(text, r'[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]+|\z)', 0)"
    pieces = """
        transform(sequence(0, size(cuts)), j -> concat(
            case when j = 0 then ''
                when contains(array_join(slice(words, cuts[j - 1].from + 2,
                    cuts[j - 1].to - cuts[j - 1].from - 1), ''), '\\n') then '{CUT}\\n{CUT}'
                else '{CUT}' end,
            array_join(slice(words, if(j = 0, 0, get(cuts, j - 1).to) + 1,
                coalesce(get(cuts, j).from, n_words) - if(j = 0, 0, get(cuts, j - 1).to)), ''),
            regexp_extract(get(words, coalesce(get(cuts, j).from, n_words)), r'^[\\x20\\x09-\\x0D]*+', 0)))
    """.replace("{CUT}", CUT)
    space = r"[\x20\x09\x0B-\x0D]*+"
    lines = rf"""
        transform(
            filter(split(array_join(pieces, ''), '\n'), l -> not l rlike r'^(?:{space}{CUT})+{space}\z'),
            l -> if(contains(l, '{CUT}'),
                regexp_replace(regexp_replace(l, r'^(?:{space}{CUT})+{space}|(?<![\x20\x09\x0B-\x0D]){space}{CUT}[\x20\x09\x0B-\x0D{CUT}]*\z', ''),
                    r'{CUT}[\x20\x09\x0B-\x0D{CUT}]*', ''), l))
    """
    return (
        joined.withColumn("n_words", F.when(F.col("cuts").isNotNull(), F.regexp_count("text", F.lit(WORD_PATTERN))))
        .withColumn("words", F.when(F.col("cuts").isNotNull(), F.expr(words)))
        .withColumn("cuts", F.expr("transform(cuts, c -> struct(c.from as from, least(c.to, n_words) as to))"))
        .withColumn("pieces", F.when(F.col("cuts").isNotNull(), F.expr(pieces)))
        .withColumn("remaining", F.when(F.col("cuts").isNotNull(), F.expr(lines)))
    )


def without_repeats(
    docs: DataFrame, min_words: int = 50, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``document`` (all columns of ``docs``, its text cleaned) and ``n_removed_lines``, those gone whole."""
    hashed = [docs[id].alias("id"), F.xxhash64(docs[text]).alias("hash")]
    cuts = repeated_passages(docs.select(*hashed, docs[text].alias("text")), min_words)
    cuts = cuts.withColumnsRenamed({"id": "cut_id", "hash": "cut_hash"})
    rows = docs.select(*hashed, F.struct(*[docs[name] for name in docs.columns]).alias("document"))
    joined = rows.join(
        cuts.hint("shuffle_hash"), (F.col("hash") == F.col("cut_hash")) & F.col("id").eqNullSafe(F.col("cut_id")), "left"
    )
    # Copies of a text too short to be a passage stay.
    long_enough = F.regexp_count(F.col("document")[text], F.lit(WORD_PATTERN)) >= min_words
    joined = joined.withColumn("cuts", F.when(F.col("cuts").isNotNull() & long_enough, F.col("cuts")))
    given = F.col("document")[text]
    joined = _remaining_lines(joined.withColumn("text", F.when(F.col("cuts").isNotNull(), _escaped(given))))
    cleaned = F.when(F.col("remaining").isNull(), given).otherwise(_restored(F.array_join("remaining", "\n")))
    result = F.struct(
        F.struct(
            *[
                (cleaned if name == text else F.col("document")[name]).alias(name)
                for name in docs.columns
            ]
        ).alias("document"),
        F.when(F.col("remaining").isNull(), 0)
        .otherwise(F.size(F.split("text", "\n")) - F.size("remaining"))
        .cast("long")
        .alias("n_removed_lines"),
    )
    # Out of a generator, as a filter on the cleaned text would else repeat all the steps above many times over.
    return joined.select(F.explode_outer(F.array(result)).alias("result")).select("result.*")
