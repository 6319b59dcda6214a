"""Quality rules: how far a document's character and word use is from its language's.

For each labelled language, the corpus gives two reference histograms: shares of
character classes, and shares of the words that most of its documents have, with all
other words as one more bin. A document is held against every reference by the
Jensen-Shannon distance, and its least distance counts. Texts that are too short for a
fair histogram are not judged by it, and neither are texts in a language without a
reference: letters with hardly a common word. Plain repetition and length rules go first.

All of it is column expressions. A null or empty text has no words and fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meetpulse.llm.common import UPPER, WHITE_SPACE, words_of

#: Shares of character classes, and of each common word of any language, by language.
References = dict[str, tuple[list[float], dict[str, float]]]
SYMBOLS = "#*$%&|<>"
_CLASSES = {
    "upper": UPPER,
    "lower": UPPER.lower(),
    "digit": "0123456789",
    "space": WHITE_SPACE,
    "stop": ".,;:!?",
    "mark": "\"'()-[]{}/\\_=+@^~`" + SYMBOLS,
}
#: What stands for the characters of a class once the lower-case letters are gone.
_STANDS = {"upper": "A", "digit": "0", "space": " ", "stop": ".", "mark": "-"}
WINDOW = 5


def _reduced(text: Column) -> Column:
    """The text without a to z, each other character of a class by what stands for it.

    Symbols become ``#``. One pass over the text serves the counts of all classes.
    """
    found = {c: stand for name, stand in _STANDS.items() for c in _CLASSES[name]}
    found |= dict.fromkeys(SYMBOLS, "#")
    return F.translate(text, "".join(found) + _CLASSES["lower"], "".join(found.values()))


def _count(text: Column, character: str) -> Column:
    """How often a text has the character."""
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def _total(numbers: Column, kind: str = "bigint") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(kind), lambda a, b: a + b.cast(kind))


def _plain_words(text: Column) -> Column:
    """Words in lower case without the marks that end a sentence or a part of it."""
    return F.split(F.lower(text), "[\\x20\\x09-\\x0D.,;:!?]+")


def common_words(docs: DataFrame, text: str = "text", lang: str = "lang",
                 most: int = 25) -> list[str]:
    """The words that most documents of each language have, of all languages together."""
    held = (docs.where(F.col(lang).isNotNull())
            .select(F.col(lang).alias("lang"),
                    F.explode(F.array_distinct(_plain_words(F.col(text)))).alias("word"))
            .where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    found = held.withColumn("place", place).where(F.col("place") <= most).select("word").distinct()
    return sorted(row.word for row in found.collect())  # languages times ``most`` at most


def _measured(docs: DataFrame, text: str, common: list[str], *kept: Column) -> DataFrame:
    """Character-class counts and the common words of each text, beside ``kept`` columns."""
    value = F.coalesce(F.col(text), F.lit(""))
    plain = _plain_words(value)
    reduced = docs.select(
        *kept, value.alias("text"), words_of(value).alias("words"),
        F.filter(plain, lambda w: w.isin(common)).alias("common"),
        _reduced(value).alias("reduced")).withColumn("n_symbols", _count(F.col("reduced"), "#"))
    count = {name: _count(F.col("reduced"), stand) for name, stand in _STANDS.items()}
    count["lower"] = F.length("text") - F.length("reduced")
    count["mark"] += F.col("n_symbols")
    return reduced.withColumn("classes", F.array(*map(count.get, _CLASSES), F.length("text")))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang",
                        most: int = 25) -> References:
    """Shares of character classes and of common words for each language, over all rows.

    Each language adds ``most`` common words. Languages without a text get no reference.
    """
    common = common_words(docs, text, lang, most)
    measured = _measured(docs.where(F.col(lang).isNotNull()), text, common,
                         F.col(lang).alias("lang"))
    n = len(_CLASSES) + 1
    bins = F.concat(
        F.transform("classes", lambda c, i: F.struct(i.cast("string").alias("bin"),
                                                     c.cast("bigint").alias("n"))),
        F.transform("common", lambda w: F.struct(F.concat(F.lit("w:"), w).alias("bin"),
                                                 F.lit(1).cast("bigint").alias("n"))),
        F.array(F.struct(F.lit("words").alias("bin"), F.size("words").cast("bigint").alias("n"))))
    counted: dict[str, dict[str, int]] = {}
    rows = (measured.select("lang", F.inline(bins)).groupBy("lang", "bin")
            .agg(F.sum("n").alias("n")).collect())  # languages times bins
    for language, name, count in rows:
        counted.setdefault(language, {})[name] = count
    references = {}
    for language, found in counted.items():
        if found[str(n - 1)] and found["words"]:
            classes = [found[str(i)] / found[str(n - 1)] for i in range(n - 1)]
            references[language] = ([*classes, max(0.0, 1 - sum(classes))],
                                    {w: found.get(f"w:{w}", 0) / found["words"] for w in common})
    return references


def _part(p: Column, q: Column) -> Column:
    """What one bin adds to the Jensen-Shannon divergence, in bits."""
    half = F.lit(0.5)
    side = lambda a: F.when(a > 0, half * a * F.log2(2 * a / (p + q))).otherwise(0.0)
    return side(p) + side(q)


def _class_distance(reference: list[float]) -> Column:
    whole = F.greatest(F.get("classes", F.lit(len(_CLASSES))), F.lit(1))
    shares = [F.get("classes", F.lit(i)) / whole for i in range(len(_CLASSES))]
    shares.append(F.greatest(F.lit(0.0), 1 - sum(shares, F.lit(0.0))))
    return F.sqrt(F.greatest(F.lit(0.0), sum(
        (_part(p, F.lit(q)) for p, q in zip(shares, reference)), F.lit(0.0))))


def _word_distance(words: dict[str, float]) -> Column:
    """``word_shares`` lists only the bins that the document has; the last is all other words.

    A bin that only the reference has adds half its share.
    """
    reference = [*words.values(), max(0.0, 1 - sum(words.values()))]
    shares = F.array(*map(F.lit, reference))
    present = F.transform("word_shares", lambda s: _part(s.share, F.element_at(shares, s.bin))
                          - F.element_at(shares, s.bin) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.lit(0.5) * sum(reference) + _total(present, "double")))


def _in_no_known_language() -> Column:
    """Hardly a common word, though most characters are letters or spaces."""
    letters = F.length("text") - F.length(F.regexp_replace("text", "[\\p{L}\\p{M}\\s]+", ""))
    return F.when(100 * F.size("common") < F.size("words"),
                  4 * letters >= 3 * F.length("text")).otherwise(False)


def divergence_rules(docs: DataFrame, references: References,
                     doc_id: str = "doc_id", text: str = "text", min_words: int = 10,
                     max_repeated: int = 20, min_chars: int = 200, max_class_distance: float = 0.25,
                     min_histogram_words: int = 200, max_word_distance: float = 0.3) -> DataFrame:
    """One row for each document with its counts, distances and verdict.

    ``base_failed`` holds for fewer than ``min_words`` words, or if over
    ``max_repeated`` percent of them lie in repeated five-word windows. ``kept``
    also needs the distances to stay within bounds, for texts of at least
    ``min_chars`` characters and ``min_histogram_words`` words.
    """
    word = lambda i: F.get("words", i)
    common = list(next(iter(references.values()))[1]) if references else []
    measured = _measured(docs, text, common, F.col(doc_id).alias("doc_id"))
    size = F.size("words")
    windows = F.transform(
        F.slice("words", 1, F.greatest(size - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(word(i + k) for k in range(1, WINDOW))))
    lines = F.filter(F.split("text", "\n", -1),
                     lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    sorted_common = F.sort_array("common")
    counted = measured.select(
        "doc_id", "classes", size.cast("bigint").alias("n_words"),
        (F.length("text") - F.get("classes", F.lit(list(_CLASSES).index("space"))))
        .cast("bigint").alias("word_chars"),
        F.col("n_symbols").cast("bigint").alias("n_symbols"),
        lines.alias("lines"), windows.alias("windows"), sorted_common.alias("common"),
        _in_no_known_language().alias("foreign"))
    # Most texts repeat no window and need no sorting.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    sorted_windows = F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).otherwise(
            F.array().cast("array<struct<hash:bigint,at:int>>"))
    counted = counted.select(
        "doc_id", "classes", "n_words", "word_chars", "n_symbols", "common", "foreign",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        sorted_windows.alias("windows"), F.array_distinct("common").alias("distinct"))
    same = lambda h, i: F.coalesce(F.get("windows", i).hash == h.hash, F.lit(False))
    places = F.array_sort(F.transform(
        F.filter("windows", lambda h, i: same(h, i - 1) | same(h, i + 1)), lambda h: h.at))
    first = lambda w: F.array_position("common", w)
    total = F.greatest(F.col("n_words"), F.lit(1))
    other = F.struct(F.lit(len(common) + 1).cast("int").alias("bin"),
                     ((F.col("n_words") - F.size("common")) / total).alias("share"))
    word_bins = F.transform("distinct", lambda w, i: F.struct(
        F.array_position(F.array(*map(F.lit, common or [""])), w).cast("int").alias("bin"),
        ((F.coalesce(first(F.get("distinct", i + 1)), F.size("common") + 1) - first(w))
         / total).alias("share")))
    counted = counted.select(
        "doc_id", "classes", "n_words", "word_chars", "n_symbols", "n_dup_lines", "foreign",
        places.alias("places"), F.concat(word_bins, F.array(other)).alias("word_shares"))
    # Windows that overlap share words, so each adds the words up to the next one.
    covered = _total(F.transform("places", lambda p, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - p, F.lit(WINDOW)))))
    least = lambda distance, side: F.least(
        *(distance(reference[side]) for reference in references.values()), F.lit(1.0), F.lit(1.0))
    judged = counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "foreign",
        covered.alias("n_repeat_words"), F.get("classes", F.lit(len(_CLASSES))).alias("n_chars"),
        (least(_class_distance, 0) if references else F.lit(0.0)).alias("class_distance"),
        (least(_word_distance, 1) if references else F.lit(0.0)).alias("word_distance"))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    strange = ((F.col("n_chars") >= min_chars) & (F.col("class_distance") > max_class_distance)
               | (F.col("n_words") >= min_histogram_words)
               & (F.col("word_distance") > max_word_distance))
    kept = ~failed & (F.col("foreign") | ~strange)
    return judged.withColumns({"base_failed": failed, "kept": kept}).drop("n_chars", "foreign")
