"""Rearrange texts so that a language model learns to fill in a missing middle.

Each text is cut in two places that its id decides, and its parts are written in another
order behind markers: prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``).
A share of the texts stays ``plain``, and so does every text in which a marker would be
ambiguous, so that the original text can always be restored.

The cut is made by one match of a pattern with counted, possessive groups, one for the prefix
and one for the middle. Such groups never give characters back, so a match takes one pass.
Everything runs in DataFrame expressions, row by row and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = "<[PSM]>"
COUNTED_TOGETHER = 1024


def count_characters(text: Column) -> Column:
    """Number of code points. Most are counted in blocks, so that few matches are held at a time."""
    block = f"(?s).{{{COUNTED_TOGETHER}}}"
    rest = F.regexp_extract(text, rf"(?s)\A(?:.{{{COUNTED_TOGETHER}}})*+(.*+)", 1)
    return F.regexp_count(text, F.lit(block)).cast("long") * COUNTED_TOGETHER + F.regexp_count(rest, F.lit("(?s)."))


def infill(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "output",
    seed: str = "1",
    plain_percent: int = 10,
    spm_percent: int = 20,
) -> DataFrame:
    """``df`` with the rearranged text in ``output_col`` and how it was made in column ``infilling``.

    ``infilling`` is a struct of ``n`` (code points of the text), ``form`` (``plain``, ``psm``
    or ``spm``), and ``prefix_chars`` and ``middle_chars`` (null if plain). ``spm_percent`` is the
    share among texts that aren't plain. The same id and seed always give the same form and, for a
    text of the same length, the same cuts, so repeated rows give repeated results. A null text
    counts as empty, and a null id as an empty one. Columns of these two names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    text = F.coalesce(F.col(text_col), F.lit(""))
    draws = F.transform(
        F.array(*(F.lit(1 + 8 * k) for k in range(4))),
        lambda at: F.conv(F.substring(F.col("_made.digest"), at, F.lit(8)), 16, 10).cast("long"),
    )
    # One step per level, so that each regular expression runs once a row.
    rows = df.withColumn("_made", F.struct(text.alias("text"), digest.alias("digest")))
    rows = rows.withColumn("_made", F.struct("_made.text", count_characters(F.col("_made.text")).alias("n"), draws.alias("h")))
    n, h = F.col("_made.n"), [F.col("_made.h")[k] for k in range(4)]
    cuts = [h[0] % (n + 1), h[1] % (n + 1)]
    form = (
        F.when((n == 0) | F.col("_made.text").rlike(MARKER) | (h[2] % 100 >= 100 - plain_percent), "plain")
        .when(h[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    prefix = F.when(form != "plain", F.least(*cuts))
    middle = F.when(form != "plain", F.greatest(*cuts) - F.least(*cuts))
    rows = rows.withColumn(
        "infilling", F.struct(n.alias("n"), form.alias("form"), prefix.alias("prefix_chars"), middle.alias("middle_chars"))
    )
    parts = F.concat(
        F.lit(r"(?s)\A(.{"), F.col("infilling.prefix_chars"), F.lit("}+)(.{"), F.col("infilling.middle_chars"), F.lit("}+)(.*+)")
    )
    order = F.when(F.col("infilling.form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(
        f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2"
    )
    output = F.when(F.col("infilling.form") == "plain", F.col("_made.text")).otherwise(
        F.regexp_replace(F.col("_made.text"), parts, order)
    )
    return rows.withColumn(output_col, output).drop("_made")


def restore(output: Column, form: Column) -> Column:
    """The original text from an output of :func:`infill` and its form."""
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's form and cuts, with digests of the rearranged text and of the text restored from it."""
    docs = infill(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        "infilling.*",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("infilling.form")), 256).alias("restored_sha256"),
    )


INFILLED_DOCUMENTS_SQL = """
WITH d AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n, sha256('1:' || doc_id) AS h
    FROM documents
), r AS (
    SELECT *, list_transform([1, 9, 17, 25], lambda k: CAST('0x' || substr(h, k, 8) AS BIGINT)) AS x FROM d
), c AS (
    SELECT *, least(x[1] % (n + 1), x[2] % (n + 1)) AS a, greatest(x[1] % (n + 1), x[2] % (n + 1)) AS b,
        CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR x[3] % 100 >= 90 THEN 'plain'
             WHEN x[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM r
), p AS (
    SELECT *, substr(text, 1, a) AS prefix, substr(text, a + 1, b - a) AS middle, substr(text, b + 1) AS suffix FROM c
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN a END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN b - a END AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN text
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM p
"""
