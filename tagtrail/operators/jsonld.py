"""Structured-data (JSON-LD) audit of stored pages.

Blocks are found with a regular expression in the JVM
(``regexp_extract_all``); only strict JSON validation runs in Python, as an
Arrow-batched pandas UDF around the standard ``json`` parser, because
Spark's own parsers are lenient (they accept trailing text) or strict in
other ways (they reject repeated keys, which JSON allows). Each page is
handled in its own row: there is no shuffle, and a page's blocks never
leave its task.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A <script> element whose type attribute is exactly application/ld+json,
# in either quote style and among any other attributes; group 2 is its text.
JSONLD_BLOCK = (
    r"(?s)<(?i:script)\b[^>]*?\s(?i:type)\s*=\s*([\"'])application/ld\+json\1[^>]*>(.*?)</(?i:script)\s*>"
)

BLOCK_CHECK = T.ArrayType(
    T.StructType([T.StructField("blank", T.BooleanType()), T.StructField("error", T.StringType())])
)


def _reject_constant(name: str):
    raise ValueError(f"{name} is not valid JSON")


def json_error(text: str) -> str | None:
    """Why ``text`` is not one strict JSON value, or None if it is."""
    try:
        json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError) as exc:
        return str(exc)
    return None


@F.pandas_udf(BLOCK_CHECK)
def check_blocks(blocks: pd.Series) -> pd.Series:
    """Per block: whether it is blank after trimming, and its JSON error if any."""

    def one(items):
        if items is None:
            return []
        out = []
        for text in items:
            body = (text or "").strip()
            if not body:
                out.append({"blank": True, "error": None})
            else:
                out.append({"blank": False, "error": json_error(body)})
        return out

    return blocks.map(one)


def jsonld_blocks(pages: DataFrame) -> Column:
    return F.regexp_extract_all(F.col("html"), F.lit(JSONLD_BLOCK), 2)


def _checked(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", check_blocks(jsonld_blocks(pages)).alias("checks"))


def jsonld_errors(pages: DataFrame) -> DataFrame:
    """One row per non-blank JSON-LD block that is not strict JSON."""
    return (
        _checked(pages)
        .select("page_id", "url", F.posexplode("checks").alias("block_index", "check"))
        .where(F.col("check.error").isNotNull())
        .select(
            "page_id",
            "url",
            F.col("block_index").cast("int").alias("block_index"),
            F.lit("jsonld").alias("error_type"),
            F.col("check.error").alias("error_message"),
            F.concat(F.lit("JSON-LD: "), F.col("check.error")).alias("description"),
        )
    )


def jsonld_page_audit(pages: DataFrame) -> DataFrame:
    """Per page: blocks, blank blocks, invalid blocks and whether it is healthy."""
    checks = F.col("checks")
    invalid = F.size(F.filter(checks, lambda c: c["error"].isNotNull()))
    return _checked(pages).select(
        "page_id",
        "url",
        F.size(checks).cast("int").alias("blocks"),
        F.size(F.filter(checks, lambda c: c["blank"])).cast("int").alias("blank_blocks"),
        invalid.cast("int").alias("invalid_blocks"),
        (invalid == 0).alias("healthy"),
    )
