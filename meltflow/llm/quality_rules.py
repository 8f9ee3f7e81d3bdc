"""Rules that clean and reject documents, in DataFrame functions only.

Base rules look at one document: too few words, or too many words in repeated
five-word runs.  The line rule looks across documents: lines that many unrelated
documents of a host share are boilerplate and are removed, and a document that
loses nearly all of its text by that is rejected.

Copies of a page share their lines without being boilerplate.  Documents whose whole
texts agree in most word runs therefore form a group, and a line counts once for each
group that has it.  It is boilerplate from a share of its host's groups on, so results
do not depend on the size of the table.  Pages that consist of one template but for a few words are copies
in this sense.

Defined cases: a null text has no words and fails; documents without a host form one
host; rows without an id lose no lines; rows that repeat an id are judged one by one
but lose the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meltflow.llm.frames import connected_components, settled, with_once

SPACES = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
RUN_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Share of a host's groups that must have a line, and their least number, which rules out chance.
SHARING = 0.01
MIN_SHARING = 3
#: Groups with a line per document of its largest group; fewer are copies edited beyond recognition.
MIN_OTHERS = 0.05
#: Share of word runs in which near copies agree.
COPY_AGREEMENT = 0.7
SKETCH_SIZE = 64
#: Samples of a sketch by which near copies find each other.
SAMPLES = 8
#: Share of a document's characters that its boilerplate may take.
MAX_REMOVED = 0.8


def text_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def _symbol_count(text: Column) -> Column:
    rest = text
    for symbol in SYMBOLS:
        rest = F.replace(rest, F.lit(symbol), F.lit(""))
    return F.length(text) - F.length(rest)


def _repeated_words(runs: Column) -> Column:
    """Words covered by runs that occur twice or more, from the hash of every run."""
    placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def again(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(x["h"] == F.get(ordered, k)["h"], F.lit(False))
        return F.array_sort(
            F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"].cast("long"))
        )

    covered = F.aggregate(
        F.flatten(F.transform(F.array(placed), again)),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda seen, i: F.struct(
            (seen["n"] + RUN_WORDS - F.greatest(F.lit(0), seen["end"] - i)).alias("n"), (i + RUN_WORDS).alias("end")
        ),
    )
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered["n"]).otherwise(F.lit(0).cast("long"))


def with_base_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    runs = F.when(
        F.size("_codes") >= RUN_WORDS,
        F.transform(
            F.sequence(F.lit(0), F.size("_codes") - RUN_WORDS),
            lambda i: F.xxhash64(*(F.get("_codes", i + k) for k in range(RUN_WORDS))),
        ),
    ).otherwise(F.array().cast("array<long>"))
    kept = [c for c in docs.columns if c not in {*counts, "base_failed"}]
    counted = docs.select(*(F.col(f"`{c}`") for c in kept), text_words(F.col(text_col)).alias("_words"), lines.alias("_lines")).select(
        *(F.col(f"`{c}`") for c in kept),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _symbol_count(text).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.explode(F.array(F.transform("_words", lambda w: F.xxhash64(w)))).alias("_codes"),
    )
    counted = with_once(with_once(counted, "_runs", runs), "n_repeat_words", _repeated_words(F.col("_runs")))
    return counted.drop("_codes", "_runs").withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )


def _line_hash(line: Column) -> Column:
    """Hash of a line without case and outer spaces."""
    return F.xxhash64(F.trim(F.lower(line)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _sketch(text: Column) -> Column:
    """The smallest distinct hashes of a text's word runs, in order; equal texts have equal ones."""
    codes = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES), lambda w: F.hash(w))
    runs = F.transform(F.array(codes), lambda c: F.transform(c, lambda w, i: F.hash(w, F.get(c, i + 1), F.get(c, i + 2))))
    return F.slice(F.sort_array(F.array_distinct(F.flatten(runs))), 1, SKETCH_SIZE)


def _agreement(a: Column, b: Column) -> Column:
    """Estimated share of word runs that two texts have in common, from their sketches."""
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_SIZE)
    return F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both)


def copy_groups(sketches: DataFrame) -> DataFrame:
    """``(node, component)`` of the near copies among distinct rows of ``(node, sketch)``.

    Sketches that agree on one of several samples of three hashes are candidates; each
    is compared with the first one of its sample, so the work grows with the texts.
    """
    def sample(k: int) -> Column:
        return F.xxhash64(F.lit(k), F.slice(F.sort_array(F.transform("sketch", lambda h: F.hash(h, F.lit(k)))), 1, 3))

    keys = sketches.select("node", F.explode(F.array(*map(sample, range(SAMPLES)))).alias("key"))
    firsts = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    pairs = keys.join(firsts.select("key", "first"), "key").where("node <> first").select("node", "first").distinct()
    alike = (
        pairs.join(sketches, "node")
        .join(sketches.select(F.col("node").alias("first"), F.col("sketch").alias("other")), "first")
        .where(_agreement(F.col("sketch"), F.col("other")) >= COPY_AGREEMENT)
    )
    return connected_components(alike.select(F.col("node").alias("a"), F.col("first").alias("b")))


def boilerplate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``(id, lines)``: hashes of the lines that each document loses."""
    blank = F.xxhash64(F.lit(""))
    texts = with_once(
        docs.where(F.col(id_col).isNotNull()).select(
            F.col(id_col).alias("id"),
            F.xxhash64(F.col(host_col).cast("string")).alias("host"),
            F.array_remove(F.array_distinct(F.transform(_lines(F.col(text_col)), _line_hash)), blank).alias("all"),
            F.col(text_col).alias("text"),
        ),
        "sketch",
        _sketch(F.col("text")),
    )
    texts = settled(texts.where(F.size("all") > 0).select("id", "host", "all", "sketch", F.xxhash64("sketch").alias("node")))
    groups = copy_groups(texts.select("node", "sketch").dropDuplicates(["node"]))
    grouped = texts.join(groups, "node", "left").select("id", "host", "all", F.coalesce("component", "node").alias("group"))
    lines = grouped.select("id", "host", "group", F.explode("all").alias("line"))
    hosts = grouped.select("host", "group").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("of"))
    shared = (
        lines.groupBy("host", "line", "group")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("groups"), F.max("n").alias("largest"))
        .where((F.col("groups") >= MIN_SHARING) & (F.col("groups") > MIN_OTHERS * F.col("largest")))
        .join(hosts, "host")
        .where(F.col("groups") >= SHARING * F.col("of"))
    )
    return lines.join(shared, ["host", "line"], "left_semi").groupBy("id").agg(F.collect_set("line").alias("lines"))


def apply_quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """``docs`` with the base counts, ``clean_text`` without boilerplate, ``removed_share`` and ``kept``."""
    judged = with_base_rules(docs, text_col).withColumn(
        "_lines",
        F.transform(_lines(F.col(text_col)), lambda x: F.struct(_line_hash(x).alias("hash"), F.length(x).alias("size"))),
    )
    lost = boilerplate_lines(docs, id_col, text_col, host_col).select(F.col("id").alias("_id"), F.col("lines").alias("_lost"))
    gone = lambda line: F.array_contains(F.col("_lost"), line)
    sizes = F.aggregate(
        "_lines",
        F.struct(F.lit(0).alias("all"), F.lit(0).alias("gone")),
        lambda n, x: F.struct(
            (n["all"] + x["size"]).alias("all"), (n["gone"] + F.when(gone(x["hash"]), x["size"]).otherwise(0)).alias("gone")
        ),
    )
    share = F.transform(F.array(sizes), lambda n: n["gone"] / F.greatest(n["all"], F.lit(1)))
    clean = F.array_join(F.filter(_lines(F.col(text_col)), lambda line: ~gone(_line_hash(line))), "\n")
    return (
        judged.join(lost, judged[id_col] == lost["_id"], "left")
        .withColumn("removed_share", F.when(F.col("_lost").isNull(), 0.0).otherwise(F.get(share, 0)))
        .withColumn("clean_text", F.when(F.col("_lost").isNull(), F.col(text_col)).otherwise(clean))
        .withColumn("kept", ~F.col("base_failed") & (F.col("removed_share") <= MAX_REMOVED))
        .drop("_id", "_lost", "_lines")
    )
