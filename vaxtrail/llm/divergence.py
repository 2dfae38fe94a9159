"""Keep documents whose characters and common words are spread as in a known language.

Each language's reference is its share of every character class and of its
most common words over all documents.  A document far from every reference by
Jensen-Shannon distance is junk: symbol noise, tables, shouting, word salad.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxtrail.llm.text import WHITE, joined_hashes, read_table, words

# Character classes, as the inside of a regular-expression set; what is in
# none of them is small letters and white space.
CLASSES = {
    "capital": r"\p{Lu}",
    "digit": r"0-9",
    "stop": r".,;:?'\"()\-",
    "mark": r"#*$%&|<>!@^_=+~/\\\[\]{}`",
}
COMMON_WORDS = 50
# Texts with fewer words vary too much by chance to be compared.
LEAST_WORDS = 40
# Largest distance (0 to 1) from the nearest reference that is kept.
CLASS_LIMIT = 0.25
WORD_LIMIT = 0.47


def base_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts that the plain rules use, with the words: ``key, text, words`` and the counts."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("words", words(F.col("text"))).withColumn("n_words", F.size("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumns({
        "word_chars": F.length(F.regexp_replace("text", WHITE, "")),
        "rare": rare_characters(F.col("text")),
        "lines": lines,
        "one": F.transform("words", lambda w: F.xxhash64(w)),
    })
    rows = rows.withColumn("two", joined_hashes(F.col("one"), F.col("one"), 1, F.col("n_words") - 1))
    rows = rows.withColumn("four", joined_hashes(F.col("two"), F.col("two"), 2, F.col("n_words") - 3))
    five = joined_hashes(F.col("four"), F.col("one"), 4, F.col("n_words") - 4)
    # Most texts repeat no four words, and so no five.
    repeated = F.when(F.size(F.array_distinct("four")) < F.size("four"), _repeated_words(five)).otherwise(0)
    return rows.withColumn("n_repeat_words", repeated).select(
        "key", "text", "rare", "words", "n_words", "word_chars",
        F.length(F.regexp_replace("rare", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), "n_repeat_words",
    )


def _repeated_words(windows: Column) -> Column:
    """Words that lie in a five-word window found twice or more."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Equal windows are neighbours after the sort.  Pairs of neighbours give
    # the positions; a later sort puts these in text order.
    def pairs(values: Column) -> Column:
        later = F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))
        return F.flatten(F.zip_with(
            F.slice(values, 1, F.size(later)), later,
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
        ))

    def covered(places: Column) -> Column:
        return F.aggregate(
            places, F.struct(F.lit(-5).alias("last"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(5), i - acc["last"])).alias("n")),
            lambda acc: acc["n"],
        )

    # The array of one element gives the sorted windows a name: they are sorted once.
    return F.transform(F.array(placed), lambda values: covered(F.array_sort(F.array_distinct(pairs(values)))))[0]


def rare_characters(text: Column) -> Column:
    """What is left of a text without small letters and white space."""
    return F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "")


def class_shares(rare: str, text: str) -> Column:
    """Share of each character class in a text whose rare characters are known; the last class is the rest."""
    size = F.greatest(F.length(text), F.lit(1))
    counts = [F.length(rare) - F.length(F.regexp_replace(rare, f"[{c}]+", "")) for c in CLASSES.values()]
    return F.transform(F.array(*counts, F.length(text) - F.length(rare)), lambda n: n / size)


def references(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[list[float]], dict[str, list[float]]]:
    """Per language, the class shares and the share of every common word.

    All documents with a language count.  What reaches the driver is bounded
    by the number of languages: ``COMMON_WORDS`` words for each.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    measured = known.withColumn("rare", rare_characters(F.col("text"))).select("lang", class_shares("rare", "text").alias("s"))
    averages = measured.groupBy("lang").agg(*[F.avg(F.col("s")[i]) for i in range(len(CLASSES) + 1)]).collect()
    classes = {row[0]: list(row[1:]) for row in averages}
    counts = known.select("lang", F.explode(words(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    # Each task first keeps its own most common words of a language, so no
    # task gets a whole vocabulary.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    ranked = counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS)
    ranked = ranked.join(counts.groupBy("lang").agg(F.sum("count").alias("total")), "lang")
    langs = sorted(classes)
    common: dict[str, list[float]] = {}
    for row in ranked.collect():
        common.setdefault(row["word"], [0.0] * len(langs))[langs.index(row["lang"])] = row["count"] / row["total"]
    return [classes[x] for x in langs], common


def _gap(p: Column, q: Column) -> Column:
    """One bin's part of twice the Jensen-Shannon divergence, in bits."""
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return part(p) + part(q)


def quality_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Measures and verdict of every row.

    A row fails the plain rules with fewer than 10 words or with over a fifth
    of its words in repeated five-word windows.  A longer text is also
    dropped if its class or word distance from every language reference is
    over its limit; below ``LEAST_WORDS`` words it is not compared.  Null
    texts have no words and fail.  Without any known language nothing is
    compared.  Repeated rows are judged each for itself.
    """
    shares, common = references(docs, text, lang)
    rows = base_measures(docs, key, text)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    columns = [F.col("key").alias(key)] + [
        F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    ]
    if not common:
        nothing = F.lit(None).cast("double")
        return rows.select(*columns, failed.alias("base_failed"), (~failed).alias("kept"),
                           nothing.alias("class_distance"), nothing.alias("word_distance"))

    table = F.create_map(*[x for w, q in common.items() for x in (F.lit(w), F.array(*map(F.lit, q)))])
    rest = F.array(*[F.lit(1.0 - sum(q[i] for q in common.values())) for i in range(len(shares))])
    rows = rows.withColumn("found", F.filter("words", lambda w: w.isin(*common))).withColumn("bins", F.transform(F.array_distinct("found"), lambda w: F.struct(
        ((F.size("found") - F.size(F.array_remove("found", w))) / F.col("n_words")).alias("p"), F.element_at(table, w).alias("q"),
    ))).withColumn("shares", class_shares("rare", "text"))

    def distances(i: Column, reference: Column) -> Column:
        classes = F.aggregate(F.zip_with("shares", reference, _gap), F.lit(0.0), lambda a, x: a + x)
        seen = F.aggregate("bins", F.struct(F.lit(0.0).alias("gap"), F.lit(0.0).alias("p"), F.lit(0.0).alias("q")), lambda a, b: F.struct(
            (a["gap"] + _gap(b["p"], b["q"][i])).alias("gap"), (a["p"] + b["p"]).alias("p"), (a["q"] + b["q"][i]).alias("q"),
        ), lambda a: a["gap"] + _gap(1 - a["p"], F.get(rest, i)) + F.greatest(1 - F.get(rest, i) - a["q"], F.lit(0.0)))
        root = lambda x: F.sqrt(F.greatest(x / 2, F.lit(0.0)))
        return F.struct((root(classes) / CLASS_LIMIT + root(seen) / WORD_LIMIT).alias("order"),
                        root(classes).alias("classes"), root(seen).alias("words"))

    known = F.array(*[F.array(*map(F.lit, s)) for s in shares])
    rows = rows.withColumn("near", F.when(
        ~failed & (F.col("n_words") >= LEAST_WORDS),
        F.array_min(F.transform(known, lambda reference, i: distances(i, reference))),
    ))
    fits = (F.col("near.classes") <= CLASS_LIMIT) & (F.col("near.words") <= WORD_LIMIT)
    return rows.select(
        *columns, failed.alias("base_failed"), (~failed & F.coalesce(fits, F.lit(True))).alias("kept"),
        F.col("near.classes").alias("class_distance"), F.col("near.words").alias("word_distance"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of the quality rules and the verdict for every document."""
    return quality_verdicts(read_table(spark, sf_dir, "documents"))
