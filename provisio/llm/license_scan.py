"""Licence notices in texts, found by ordered signature rules.

A text becomes an array of lower-case words.  The rules whose keyword is among them are tried on the words joined by
blanks, and matches become intervals of word positions.  Where detections overlap, one that lies inside an interval of a
rule of better rank, or inside a longer one of the same rank, is suppressed; plain mentions are always kept.  Everything
is a column expression, so a text without keywords costs one split and one set lookup.

Defined results: a null or empty text has no words and no detections; other columns pass through; repeated rows give
repeated results.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provisio.llm.license_rules import signature_rules
from provisio.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands before a match; no word has it.
MARK = "\x01"
#: Detections that are compared one by one.
BLOCK = 512
FOUND_TYPE = "array<struct<start:int,back:int,rank:int,label:string,weight:double>>"
RULE_TYPE = "array<struct<label:string,keyword:string,pattern:string,rank:int,weight:double>>"


def _places(joined: Column, rule: Column) -> Column:
    """Detections of the rule's pattern; ``back`` is the negative end, so that sorting puts longer ones first.

    A mark before each match shows at which word it starts.
    """
    pattern = F.concat(F.lit("(?<![^ ])(?:"), rule["pattern"], F.lit(") "))
    found = F.regexp_extract_all(joined, pattern, F.lit(0))
    marked = F.split(F.regexp_replace(joined, pattern, F.lit(f"{MARK}$0")), F.lit(" "))
    starts = F.filter(F.transform(marked, lambda word, i: F.when(word.startswith(MARK), i)), lambda i: i.isNotNull())
    return F.when(F.size(found) > 0, F.zip_with(starts, found, lambda start, text: F.struct(
        start.alias("start"), (1 - start - F.size(F.split(text, F.lit(" ")))).alias("back"), rule["rank"].alias("rank"),
        rule["label"].alias("label"), rule["weight"].alias("weight")))).otherwise(F.array().cast(FOUND_TYPE))


def _unsuppressed(rows: DataFrame, found: str) -> DataFrame:
    """Drops suppressed detections from the sorted array ``found``.

    Whatever contains a detection sorts before it.  So each block of detections is compared within itself and with the
    furthest end per rank of every block before, which keeps texts with very many notices fast.
    """
    def contains(other: Column, one: Column) -> Column:
        reaches, longer = other["back"] <= one["back"], (other["start"] < one["start"]) | (other["back"] < one["back"])
        return reaches & (other["start"] <= one["start"]) & (other["rank"] > 0) & (
            (other["rank"] < one["rank"]) | ((other["rank"] == one["rank"]) & longer))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(found) / BLOCK).cast("int")), lambda b: F.slice(found, b * BLOCK + 1, BLOCK))
    furthest = lambda block, rank: F.array_min(F.transform(F.filter(block, lambda x: x["rank"] == rank), lambda x: F.struct(x["back"], x["start"], x["rank"])))
    tops = F.transform("_license_blocks", lambda block: F.array_compact(F.array(*(furthest(block, rank) for rank in (1, 2, 3)))))
    known = F.transform("_license_blocks", lambda block, b: F.struct(
        block.alias("block"), F.flatten(F.slice("_license_tops", F.lit(1), b)).alias("before")))
    kept = F.flatten(F.transform("_license_blocks", lambda known: F.filter(known["block"], lambda one: (one["rank"] == 0) | ~(
        F.exists(known["block"], lambda o: contains(o, one)) | F.exists(known["before"], lambda o: contains(o, one))))))
    return rows.withColumn("_license_blocks", blocks).withColumn("_license_tops", tops).withColumn("_license_blocks", known).withColumn(
        found, kept).drop("_license_blocks", "_license_tops")


def scan_licenses(docs: DataFrame, text_col: str = "text", words_col: str = "n_words", found_col: str = "licenses") -> DataFrame:
    """Adds the number of words and the detections (label, rank, weight, start, end by word position) to every row.

    They take the place of columns that already have these names.
    """
    rules = signature_rules()
    all_rules = F.from_json(F.lit(json.dumps(rules)), RULE_TYPE)
    keywords = F.lit(sorted({r["keyword"] for r in rules}))
    words = "_license_words"
    split = docs.withColumn(words, F.regexp_extract_all(F.lower(F.coalesce(text_col, F.lit(""))), F.lit(WORD), F.lit(0)))
    present = F.array_intersect(words, keywords)
    joined = F.concat(F.array_join(words, " "), F.lit(" "))
    tried = F.filter(all_rules, lambda r: F.array_contains(F.col("_license_keywords"), r["keyword"]))
    found = F.flatten(F.transform(tried, lambda r: _places(F.col("_license_text"), r)))
    split = split.withColumn("_license_keywords", present).withColumn(
        "_license_text", F.when(F.size("_license_keywords") > 0, joined))
    split = split.withColumn("_license_found", F.when(F.size("_license_keywords") > 0, F.array_sort(found)).otherwise(F.array().cast(FOUND_TYPE)))
    shown = F.transform("_license_found", lambda x: F.struct(x["label"], x["rank"], x["weight"], x["start"], (-x["back"]).alias("end")))
    return _unsuppressed(split, "_license_found").withColumn(words_col, F.size(words).cast("long")).withColumn(found_col, shown).drop(
        words, "_license_keywords", "_license_text", "_license_found")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: where plain mentions stand, and all labels with a confidence."""
    found = scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("licenses", lambda x: x["rank"] == 0)
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda x: x["start"])).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["weight"])), F.lit(0.0)).alias("score"))
