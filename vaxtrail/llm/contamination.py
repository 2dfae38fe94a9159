"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are compared as templates in which numbers, units and capitalised words
are typed placeholders.  A question counts as found where a run of template
words agrees and the placeholders' values correspond one to one: the same
question with new values passes, an accidental likeness does not.  Letter case
hides nothing: words that differ in case only agree, so a text in capitals is
compared word by word.

Common blocks of four words tell where a document and a question may meet.
There the whole question is laid over the document, so a run is as long as it
really is and a name must keep its new value throughout.  Questions too short
for a block are looked for as sentences of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxtrail.llm.text import read_table

# What separates words; apostrophes and hyphens do too.
BETWEEN = r"[^\p{L}\p{N}]+"
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l s min h ms hz kw w v a j n pa k c f "
    "metres meters kilometres kilometers miles feet inches grams kilograms pounds litres liters "
    "seconds minutes hours days weeks months years dollars euros cents percent degrees"
).split()
# Template words that must agree in a row, or all words of a shorter question.
RUN = 12
# Shorter questions, in words, are looked for as whole sentences.
LEAST = 8
# What ends a sentence, or sets a quoted one apart.
ENDS = r"[.?!:;\n\"“”()]+"
# Words of a block, and of the text seen on either side of it.  Blocks start
# at every fifth word of a document and at every word of a question, so any
# common run of eight words holds a block of the document.
BLOCK, STEP, SIDE = 4, 5, 8
# Question blocks that are sent to every task, at most (about 500 bytes
# each); a larger benchmark is joined by shuffling instead.
MAX_BROADCAST = 200_000


def template_text(text: Column) -> Column:
    """A text with placeholders: ``N`` a name, ``0`` a number, ``1`` a unit after a number.

    Words keep their number and order, so values can be found by position.
    """
    return F.regexp_replace(_without_numbers(text), r"\p{Lu}[\p{L}]*", "N")


def _without_numbers(text: Column) -> Column:
    """A text with placeholders for numbers and units only."""
    text = F.regexp_replace(text, r"[0-9]+", "0")
    return F.regexp_replace(text, r"(?i)0([ -])(?:" + "|".join(UNITS) + r")(?![\p{L}\p{N}])", "0$11")


def _folded(text: Column) -> Column:
    """A text without letter case; upper case first, as some letters become two there."""
    return F.lower(F.upper(text))


def _placed(text: Column, pad: str) -> Column:
    """Words of a text between ``SIDE`` fillers, which equal no word and no other text's fillers."""
    fill = F.array_repeat(F.lit(pad), SIDE)
    return F.concat(fill, F.filter(F.split(text, BETWEEN), lambda w: w != ""), fill)


def _blocks(template: str, cased: str, step: int) -> Column:
    """Position and hash of the blocks of a padded text, given as template and with its names.

    Every block has a hash without letter case; one with names has another
    with their placeholders.
    """
    last = F.size(template) - SIDE - BLOCK + 1
    places = F.when(last > SIDE, F.sequence(F.lit(SIDE + 1), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    same = F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(_folded(F.array_join(F.slice(cased, i, BLOCK), " "))).alias("hash")))
    named = F.filter(places, lambda i: F.array_contains(F.slice(template, i, BLOCK), "N"))
    return F.concat(same, F.transform(named, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(template, i, BLOCK)).alias("hash"))))


def _around(words: Column | str, at: str) -> Column:
    return F.slice(words, F.col(at) - SIDE, BLOCK + 2 * SIDE)


def _longest(flags: Column | str) -> Column:
    """Length of the longest run of true flags."""
    start = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))
    return F.aggregate(flags, start, lambda acc, same: F.struct(
        F.when(same, acc["run"] + 1).otherwise(0).alias("run"),
        F.greatest(acc["best"], F.when(same, acc["run"] + 1).otherwise(0)).alias("best"),
    ), lambda acc: acc["best"])


def _runs(flags: str, least: str) -> Column:
    """Start and length of every run of at least ``least`` true flags."""
    gaps = F.filter(F.transform(flags, lambda same, i: F.when(~same, i + 1)), lambda i: i.isNotNull())
    before, after = F.concat(F.array(F.lit(0)), gaps), F.concat(gaps, F.array(F.size(flags) + 1))
    runs = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length")))
    return F.filter(runs, lambda run: run["length"] >= F.col(least))


def _agree(template: str, other_template: str, plain: str, other_plain: str) -> Column:
    """Whether each pair of words is equal, as template or as it stands."""
    alike = F.zip_with(template, other_template, lambda a, b: a == b)
    return F.zip_with(alike, F.zip_with(plain, other_plain, lambda a, b: a == b), lambda a, b: a | b)


def question_words(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Every distinct question with a number of its own, its words and its template."""
    rows = benchmark.where(F.col(text).isNotNull()).select(F.col(key).alias("item"), F.col(text).alias("item_text")).distinct()
    rows = rows.withColumns({
        "question": F.xxhash64("item", "item_text"),
        "item_template": _placed(template_text(F.col("item_text")), "<"),
        "item_cased": _placed(_without_numbers(F.col("item_text")), "<"),
        "item_plain": F.transform(_placed(F.col("item_text"), "<"), _folded),
    }).withColumn("length", F.size("item_template") - 2 * SIDE)
    return rows.withColumn("needed", F.least("length", F.lit(RUN)))


def question_blocks(questions: DataFrame) -> DataFrame:
    """Every block of every question with the template and the words around it."""
    rows = questions.select("*", F.explode(_blocks("item_template", "item_cased", 1)).alias("b")).withColumn("item_at", F.col("b.at"))
    around = [_around(c, "item_at").alias(c) for c in ("item_template", "item_plain")]
    return rows.select("question", "needed", "item_at", F.col("b.hash").alias("hash"), *around)


def _meetings(rows: DataFrame, blocks: DataFrame, few: bool) -> DataFrame:
    """Rows with a question they share a run of words with, and how far its words are shifted there.

    Few blocks go to every task.  Many are joined by shuffling blocks of the
    documents, each with the words around it only; the texts follow for the
    places found.
    """
    placed = rows.withColumns({"template": _placed(template_text(F.col("text")), ">"), "cased": _placed(_without_numbers(F.col("text")), ">")})
    found = placed.select("key", "text", "template", F.explode(_blocks("template", "cased", STEP)).alias("b")).select("*", "b.at", "b.hash")
    near = {"template": _around("template", "at"), "plain": F.transform(_around(_placed(F.col("text"), ">"), "at"), _folded)}
    meet = _longest(_agree("template", "item_template", "plain", "item_plain")) >= F.col("needed")
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    if few:
        found = found.select("key", "text", "template", "at", "hash").join(F.broadcast(blocks), "hash")
        return found.withColumns(near).where(meet).select("key", "text", "question", shift)
    found = found.select(F.sha2("text", 256).alias("digest"), "at", "hash", *[c.alias(n) for n, c in near.items()])
    places = found.join(blocks, "hash").where(meet).select("digest", "question", shift).distinct()
    return rows.withColumn("digest", F.sha2("text", 256)).join(places, "digest").select("key", "text", "question", "shift")


def _laid_over(meetings: DataFrame, questions: DataFrame) -> DataFrame:
    """Judge every place by the whole question: ``key, item, run, changed``; the last two are null if it fails.

    Nothing is filtered here: Spark would move the filter below these steps
    and work them out once for each mention.
    """
    rows = meetings.join(questions.select("question", "item", "item_template", "item_plain", "length", "needed"), "question")
    # Words of the question that the document's start or end cuts off are left out.
    start = SIDE + 1 + F.col("shift")
    cut = F.greatest(1 - start, F.lit(0))
    rows = rows.withColumns({
        "template": F.slice(_placed(template_text(F.col("text")), ">"), start + cut, F.col("length") - cut),
        "plain": F.transform(F.slice(_placed(F.col("text"), ">"), start + cut, F.col("length") - cut), _folded),
    })
    rows = rows.withColumns({c: F.slice(c, SIDE + 1 + cut, F.size("template")) for c in ("item_template", "item_plain")})
    rows = rows.withColumns({
        "agree": _agree("template", "item_template", "plain", "item_plain"),
        "own": _longest(F.zip_with("plain", "item_plain", lambda a, b: a == b)),
        "words": F.arrays_zip("template", "item_template", "plain", "item_plain"),
    }).withColumn("runs", _runs("agree", "needed"))
    rows = rows.withColumn("words", F.flatten(F.transform("runs", lambda run: F.slice("words", run["start"], run["length"]))))
    # Values of the placeholders on which both templates agree.
    rows = rows.withColumn("slots", F.filter(
        "words", lambda x: (x["template"] == x["item_template"]) & x["template"].isin("N", "0", "1"),
    ))
    pairs = F.array_distinct(F.transform("slots", lambda x: F.struct(x["plain"], x["item_plain"])))
    one_to_one = (F.size(pairs) == F.size(F.array_distinct("slots.plain"))) & (F.size(pairs) == F.size(F.array_distinct("slots.item_plain")))
    # The same word on both sides is no placeholder's doing, capital or not.
    loose = F.filter("slots", lambda x: (x["template"] != "N") | (x["plain"] != x["item_plain"]))
    plain_enough = 3 * (F.size("words") - F.size(loose)) >= 2 * F.col("needed")
    rows = rows.withColumn("fits", one_to_one & plain_enough & (F.size("runs") > 0))
    run = F.when(F.col("fits"), F.array_max("runs.length")).when(F.col("own") >= F.col("needed"), F.col("own"))
    changed = F.exists("slots", lambda x: x["plain"] != x["item_plain"])
    return rows.select("key", "item", run.alias("run"), F.when(run.isNotNull(), changed).alias("changed"))


def _sentences(text: Column) -> Column:
    """The sentences of a text that have a word, without letter case and with single spaces."""
    bare = F.transform(F.split(text, ENDS), lambda s: F.trim(F.regexp_replace(_folded(s), BETWEEN, " ")))
    return F.filter(bare, lambda s: s != "")


def _short_questions(rows: DataFrame, questions: DataFrame) -> DataFrame:
    """Questions under ``LEAST`` words that stand in a text as sentences of their own."""
    short = questions.where((F.col("length") > 0) & (F.col("length") < LEAST)).withColumn("sentences", _sentences(F.col("item_text")))
    # At most LEAST - 1 numbers, as every sentence has a word.
    sizes = [r[0] for r in short.select(F.size("sentences")).distinct().collect()]

    def joined(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("sentences") - size + 1)
        here = F.transform(starts, lambda i: F.array_join(F.slice("sentences", i, size), "|"))
        return F.when(F.size("sentences") >= size, here).otherwise(F.array().cast("array<string>"))

    texts = rows.withColumn("sentences", _sentences(F.col("text")))
    found = texts.select("key", F.explode(F.array_distinct(F.concat(*map(joined, sizes)))).alias("asked"))
    # No short question is longer, so nothing else has to be shuffled.
    found = found.where(F.size(F.split("asked", r"[ |]")) < LEAST)
    return found.join(short.withColumn("asked", F.array_join("sentences", "|")), "asked").select(
        "key", "item", F.col("length").alias("run"), F.lit(False).alias("changed"),
    )


def find_questions(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Pairs of a row's key and a question found in it: ``key, item, longest_run, changed``.

    ``longest_run`` counts the words in a row that agree, and ``changed``
    tells whether every place found has other values than the question.  A
    question under eight words counts where it stands as a sentence of its
    own, in its own wording.  Null and empty texts hold nothing.  Rows with
    equal keys, null included, count together.  At least eight agreeing words
    must be plain ones, or two thirds of a shorter question, unless a run is
    the question's own wording.
    """
    questions = question_words(benchmark, item, item_text)
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    long = questions.where(F.col("length") >= LEAST)
    blocks = question_blocks(long)
    few = blocks.count() <= MAX_BROADCAST
    # There are fewer questions than blocks, and about as many words.
    places = _laid_over(_meetings(rows, blocks, few), F.broadcast(long) if few else long)
    if not questions.where((F.col("length") > 0) & (F.col("length") < LEAST)).isEmpty():
        places = places.unionByName(_short_questions(rows, questions))
    return places.groupBy("key", "item").agg(
        F.max("run").alias("longest_run"), F.every("changed").alias("changed")
    ).where("longest_run is not null").select(F.col("key").alias(key), F.col("item").alias(item), "longest_run", "changed")


def document_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark questions found in the documents, one row for each pair."""
    return find_questions(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
