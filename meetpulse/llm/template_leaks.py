"""Benchmark items in documents, also where their numbers, names or units were changed.

Numbers, units after a number, and names inside a sentence become typed
placeholders; the other words, in lower case and without punctuation, stay. Runs
of words of this template are hashed and joined with those of the benchmark.
Where item and document line up, changed values behind the placeholders must map one
to one: a question with new values repeats each of them wherever the original
repeats its own. Runs that stand there word for word count in any case.

All of it is column expressions and joins. A null or empty text has no runs. An
item with fewer words than a run is sought as a whole. Where a template says too little,
because an item is very short or mostly numbers, its exact words and values are sought.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from meetpulse.operators.joins import broadcast_if_small

#: Words that name a unit when they follow a number.
UNITS = ("%|percent|mm|cm|m|km|mg|g|kg|t|ml|l|s|ms|min|mins|h|hr|hrs|second|seconds|minute|minutes|"
         "hour|hours|day|days|week|weeks|month|months|year|years|meter|meters|metre|metres|"
         "kilometer|kilometers|kilometre|kilometres|mile|miles|foot|feet|inch|inches|pound|pounds|"
         "gram|grams|kilogram|kilograms|liter|liters|litre|litres|dollar|dollars|euro|euros|cent|"
         "cents|degree|degrees")
_NUMBER, _UNIT, _NAME, _POINT = "\x01", "\x02", "\x03", "\x05"
#: Sorts after every placeholder and before every other word.
_LAST_SLOT = "\x04"


def template_words(text: Column) -> Column:
    """The words of a text; those that are slots start with the mark of their type."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x01-\\x05]", " ")
    text = F.regexp_replace(text, "(?<=[0-9])[.,:](?=[0-9])", _POINT)
    text = F.regexp_replace(text, f"(?<=[0-9] )(?:{UNITS})(?![\\p{{L}}\\p{{N}}])", _UNIT + "$0")
    # A capital after a sentence's end tells nothing, so it must follow a word.
    text = F.regexp_replace(text, "(?<=[\\p{L}\\p{N},] )\\p{Lu}\\p{Ll}+", _NAME + "$0")
    text = F.regexp_replace(text, f"(?<![\\p{{L}}\\p{{N}}{_POINT}])[0-9][0-9{_POINT}]*", _NUMBER + "$0")
    return F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}%\\x01-\\x05]+"), "")


def _runs(docs: DataFrame, key: str, text: str, sizes: list[int], exact_below: int) -> DataFrame:
    """``(key, run, at, slots, telling)``: every run of the given sizes in each text.

    A run is ``telling`` if it has ``exact_below`` words or more and slots for half of them
    at most. The hash of any other run covers the values in its slots as well.
    """
    words = docs.select(F.col(key).alias(key), template_words(F.col(text)).alias("words"))
    is_slot = lambda w: w < _LAST_SLOT
    hashed = words.select(
        key, "words", F.exists("words", is_slot).alias("slotted"),
        F.transform("words", lambda w: F.xxhash64(
            F.when(is_slot(w), F.substring(w, 1, 1)).otherwise(w))).alias("hashes"))

    def runs(size: int) -> Column:
        hashes = F.slice("hashes", 1, F.greatest(F.size("hashes") - (size - 1), F.lit(0)))
        return F.transform(hashes, lambda h, i: F.struct(
            F.xxhash64(F.lit(size), h, *(F.get("hashes", i + k) for k in range(1, size)))
            .alias("run"), i.alias("at"), F.lit(size).alias("size"),
            F.when(F.col("slotted"), F.filter(F.slice("words", i + 1, F.lit(size)), is_slot))
            .alias("slots")))

    few_slots = F.when(F.col("slots").isNull(), True).otherwise(F.size("slots") * 2 <= F.col("size"))
    telling = (F.col("size") >= exact_below) & few_slots
    found = hashed.select(key, F.inline(F.concat(*map(runs, sizes)))).withColumn("telling", telling)
    return found.select(key, "at", "slots", "telling", F.when(F.col("telling"), F.col("run"))
                        .otherwise(F.xxhash64("run", "slots")).alias("run"))


def template_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                   item_id: str = "item_id", text: str = "text", run_words: int = 8,
                   min_words: int = 1, exact_below: int = 5, min_covered: float = 0.3,
                   max_shift: int = 16) -> DataFrame:
    """``(doc_id, item_id, covered, same_values)`` for each item found in a document.

    ``covered`` is the share of the item's runs that stand in one passage of the
    document, ``same_values`` whether its numbers, names and units are unchanged.
    Up to ``max_shift`` words may be put in or left out between two runs.
    Runs with more slots than half their words say too little and count only for items
    that have no others; they must stand there with the same values, and so must items of
    fewer than ``exact_below`` words. An item of one word stands wherever that word does;
    ``min_words`` leaves such items out. Documents without an id count as one.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(text).alias("item_text"))
    lengths = items.select(F.least(F.size(template_words(F.col("item_text"))), F.lit(run_words))
                           .alias("size")).where(F.col("size") >= min_words).distinct()
    sizes = sorted(row[0] for row in lengths.collect())  # a few small numbers
    kind = dict(docs.dtypes)[doc_id]
    if not sizes:
        return docs.sparkSession.createDataFrame(
            [], f"doc_id {kind}, item_id {dict(items.dtypes)['item_id']}, covered double, "
                "same_values boolean")
    # A short item has one run, its whole text; a longer one only runs of the full size.
    parts = [_runs(items.where(F.size(template_words(F.col("item_text"))) == size)
                   if size < run_words else
                   items.where(F.size(template_words(F.col("item_text"))) >= size),
                   "item_id", "item_text", [size], exact_below) for size in sizes]
    wanted = parts[0]
    for part in parts[1:]:
        wanted = wanted.union(part)
    any_telling = F.max("telling").over(Window.partitionBy("item_id"))
    wanted = (wanted.withColumn("any_telling", any_telling).where("telling or not any_telling")
              .select("item_id", "run", F.col("at").alias("item_at"), F.col("slots").alias("item_slots")))
    totals = wanted.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_runs"))
    found = (_runs(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("doc_text")),
                   "doc_id", "doc_text", sizes, exact_below).drop("telling")
             .join(broadcast_if_small(wanted), "run"))
    # Runs without slots have null for them.
    changed = F.coalesce(F.col("item_slots") != F.col("slots"), F.lit(False))
    aligned = (found.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
               .agg(F.collect_set(F.when(~changed, F.col("item_at"))).alias("same"),
                    F.collect_set(F.when(changed, F.col("item_at"))).alias("runs"),
                    F.array_distinct(F.flatten(F.collect_set(F.when(
                        changed, F.arrays_zip("item_slots", "slots"))))).alias("pairs")))
    others = F.struct((-F.size("runs")).alias("order"), "shift", "runs", "pairs")
    all_of = lambda runs: F.array_distinct(F.flatten(runs))
    return (_passages(aligned, max_shift)
            .agg(all_of(F.collect_list("same")).alias("same"),
                 F.array_sort(F.collect_list(F.when(F.size("runs") > 0, others))).alias("others"))
            .join(totals, "item_id")
            .select("doc_id", "item_id",
                    (F.size(F.array_union("same", _consistent_runs(F.col("others"))))
                     / F.col("n_runs")).alias("covered"),
                    (F.size(F.array_except(all_of(F.col("others.runs")), "same")) == 0)
                    .alias("same_values"))
            .where(F.col("covered") >= min_covered)
            .groupBy("doc_id", "item_id")
            .agg(F.max("covered").alias("covered"), F.max("same_values").alias("same_values")))


def _consistent_runs(others: Column) -> Column:
    """Runs with changed values, from the alignments whose values map one to one together.

    The first alignments have the most runs; one that contradicts those before it is left out.
    """
    def add(kept: Column, new: Column) -> Column:
        pairs = F.array_union(kept.pairs, new.pairs)
        one_to_one = ((F.size(pairs) == F.size(F.array_distinct(pairs.item_slots)))
                      & (F.size(pairs) == F.size(F.array_distinct(pairs.slots))))
        return F.when(one_to_one, F.struct(F.array_union(kept.runs, new.runs).alias("runs"),
                                           pairs.alias("pairs"))).otherwise(kept)

    none = F.struct(F.array().cast("array<int>").alias("runs"),
                    F.array().cast("array<struct<item_slots:string,slots:string>>").alias("pairs"))
    return F.aggregate(others, none, add, lambda kept: kept.runs)


def _passages(aligned: DataFrame, max_shift: int) -> GroupedData:
    """Alignments of an item grouped by the passage of the document that they belong to.

    ``shift`` is where the item would start. A value with more or fewer words than the
    original's moves it a little for the rest of the passage; another copy is further off.
    """
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    starts = F.col("shift") - F.lag("shift").over(in_order) > max_shift
    return (aligned.withColumn("starts", F.coalesce(starts.cast("int"), F.lit(0)))
            .withColumn("passage", F.sum("starts").over(in_order))
            .groupBy("doc_id", "item_id", "passage"))
