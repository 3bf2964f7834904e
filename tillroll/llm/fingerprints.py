"""Document fingerprints by consistent weighted sampling.

A document is a bag of words weighted by their counts. For every sample, each
distinct word draws two gamma-distributed numbers and a uniform one, the same in
every document. The first and the last cut the logarithms of all possible counts
into steps; the word's count falls into one. The step and the second number give
the word's value, and the smallest value becomes the sample. The numbers are drawn
by way of the value that a single occurrence has, which is all that most words
need. Two documents agree
in a sample with a probability equal to the generalised Jaccard similarity of
their counts: the sum of the smaller ones divided by the sum of the larger ones.

Everything is column expressions. The words are counted and sampled where a
document's text already lies after one shuffle by its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import saved, with_position

# Samples of a fingerprint. The similarity's standard error is at most 0.5 / sqrt(SAMPLES).
SAMPLES = 64


def _uniform(bits: Column, first: int, width: int) -> Column:
    """A number between 0 and 1, both excluded, from ``width`` bits of a hash."""
    return (F.shiftrightunsigned(bits, first).bitwiseAND((1 << width) - 1) + F.lit(0.5)) / float(1 << width)


def _value(sample: int) -> Column:
    """The value of ``word`` in a sample, given its ``log_weight``; null without one.

    But for rounding, equal values mean the same word and step, as good as always.
    """
    # The value of a word that occurs once is exponentially distributed. Its distribution function
    # keeps the order of values and is a plain uniform number, so such a word needs no logarithm.
    once = _uniform(F.xxhash64("word", F.lit(2 * sample)), 11, 52)
    exponential = -F.log1p(-once)
    # Given that value, the lower end of step 0 is uniform below 1 and the upper end exceeds 1 by an
    # exponential number over the value. The step's width, the logarithm of their ratio, and the value
    # times the upper end are then two independent gamma-distributed numbers, of shape 2.
    more = F.xxhash64("word", F.lit(2 * sample + 1))
    lower = F.ln(_uniform(more, 0, 32))
    width = F.log1p(-F.ln(_uniform(more, 32, 32)) / exponential) - lower
    above = F.col("log_weight") - lower
    # What lies above the lower end, in whole steps.
    steps = above - above % width
    return F.when(F.col("log_weight") > 0, -F.expm1(-exponential * F.exp(-steps))).when(F.col("log_weight") == 0, once)


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``fingerprint`` for each row of ``keys, text``; the keys tell rows apart.

    The fingerprint is a string of 4 hexadecimal digits per sample, equal for equal
    texts; all digits are 0 for a text without words, such as an empty or null one.
    Words are runs of characters other than ASCII white space, as spelled.
    """
    spaced = F.translate("text", "\t\n\x0b\f\r", "     ")
    words = texts.select(*keys, F.explode_outer(F.split(spaced, " ")).alias("word"))
    # The empty word between two spaces stays, without a weight, so that no text is lost.
    counted = words.groupBy(*keys, F.xxhash64("word").alias("word")).agg(F.sum(F.when(F.col("word") != "", 1)).alias("weight"))
    weighted = counted.select(*keys, "word", F.ln("weight").alias("log_weight"))
    least = [F.min(_value(i)).alias(f"least_{i}") for i in range(SAMPLES)]
    drawn = weighted.groupBy(*keys).agg(*least)
    # Single precision drops what rounding may add. The last bit is set, as 0 means no words.
    digits = [F.lpad(F.hex(F.xxhash64(F.col(f"least_{i}").cast("float")).bitwiseAND(0xFFFF).bitwiseOR(1)), 4, "0") for i in range(SAMPLES)]
    fingerprint = F.when(F.col("least_0").isNotNull(), F.concat(*digits)).otherwise("0000" * SAMPLES)
    return drawn.select(*keys, fingerprint.alias("fingerprint"))


def likeness(one: str, other: str) -> Column:
    """Share of samples in which two fingerprints agree; 1 if neither text has words."""
    places = F.sequence(F.lit(1), F.lit(4 * SAMPLES - 3), F.lit(4))
    equal = F.filter(places, lambda i: F.substring(one, i, F.lit(4)) == F.substring(other, i, F.lit(4)))
    return F.size(equal) / F.lit(float(SAMPLES))


def _following(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, next_id``: each document and the one after it in descending order, the first after the last."""
    sizes = docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"))
    placed = saved(with_position(saved(sizes, "sizes"), F.col("doc_id").desc()), "places")
    after = placed.select(F.pmod(F.col("position") + 1, F.lit(max(placed.count(), 1))).alias("position"), "doc_id", "n_chars")
    return after.join(placed.select("position", F.col("doc_id").alias("next_id")), "position").drop("position")


def fingerprint_report(spark, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half comes from the next document.

    ``near_edited`` and ``near_next`` are the likeness of the document's
    fingerprint to those of its edited copy and of the next document.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    following = saved(_following(docs), "following")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    # Only the characters that the edit takes are sent to the document before.
    after = following.withColumnRenamed("doc_id", "before_id")
    heads = docs.join(after, F.col("doc_id") == F.col("next_id"))
    heads = heads.select("before_id", "n_chars", F.substring("text", F.lit(1), half).alias("head"))
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int"))
    both = docs.join(heads, F.col("doc_id") == F.col("before_id"))
    both = both.select("doc_id", "n_chars", "text", F.concat(kept, "head").alias("edited"))
    versions = F.array(
        F.struct(F.lit(False).alias("is_edited"), "text"),
        F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")),
    )
    prints = fingerprints(both.select("doc_id", F.inline(versions)), "doc_id", "is_edited")
    edited = F.col("is_edited")
    prints = prints.groupBy("doc_id").agg(
        F.max(F.when(~edited, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(edited, F.col("fingerprint"))).alias("edited_fingerprint"),
    )
    # The texts lie by doc_id on both sides here, so this join moves nothing.
    sums = both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    prints = saved(prints.join(sums, "doc_id"), "fingerprints")
    after = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return (
        prints.join(following.select("doc_id", "next_id"), "doc_id")
        .join(after, "next_id")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            likeness("fingerprint", "next_fingerprint").alias("near_next"),
        )
    )
