"""Fill-in-the-middle transformation with counted regular expressions.

A text is cut at two places that a hash of its id draws.  ``regexp_count`` gives
its length in units; a pattern of the row's own, with possessive counted groups
for prefix and middle, then captures all three parts in one match and puts them
into their new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.tables import corpus_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Units that are counted as one match; a match for each unit of a long text would fill the memory.
BLOCK = 1000


def unit_count(text: Column, unit: str = ".") -> Column:
    """How many units a text has: whole blocks first, then the units behind the last block."""
    rest = F.regexp_extract(text, rf"(?s)\A(?:{unit}{{{BLOCK}}}+)*+(.*+)", 1)
    return F.regexp_count(text, F.lit(f"(?s){unit}{{{BLOCK}}}+")) * BLOCK + F.regexp_count(rest, F.lit(f"(?s){unit}"))


def fill_in_middle(docs: DataFrame, seed: int = 1, moved: int = 90, suffix_first: int = 20, unit: str = ".") -> DataFrame:
    """``doc_id``, ``text``, ``n``, ``form``, ``prefix_units``, ``middle_units`` and ``output`` of every document.

    ``moved`` percent of the texts have their middle moved to the end; of these,
    ``suffix_first`` percent have the suffix before the prefix (form ``spm``, else
    ``psm``).  The others stay ``plain``, as do empty texts and those that hold one of
    the three marks.  ``unit`` is one atom of a regular expression whose matches cover
    any text, by default a code point.

    A null text is an empty one.  Equal rows give equal results, and rows without an
    id share one draw.  Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    rows = rows.select("doc_id", "text", unit_count(F.col("text"), unit).cast("long").alias("n"), *draws)

    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("n") == 0) | marked | (F.col("h3") % 100 >= moved)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    one, other = F.col("h1") % (F.col("n") + 1), F.col("h2") % (F.col("n") + 1)
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(one, other).alias("start"), F.greatest(one, other).alias("end"))

    length = F.col("end") - F.col("start")
    parts = F.format_string(rf"(?s)\A({unit}{{%d}}+)({unit}{{%d}}+)(.*+)\z", "start", length)
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    whole = F.col("form") == "plain"
    return rows.select(
        "doc_id",
        "text",
        "n",
        "form",
        F.when(~whole, F.col("start")).alias("prefix_units"),
        F.when(~whole, length).alias("middle_units"),
        F.when(whole, F.col("text")).otherwise(F.regexp_replace("text", parts, order)).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    psm = rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\z"
    spm = rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\z"
    return (
        F.when(form == "psm", F.regexp_replace(output, psm, "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, spm, "$2$3$1"))
        .otherwise(output)
    )


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut by code points, with digests of its training text and of what that gives back."""
    found = fill_in_middle(corpus_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
