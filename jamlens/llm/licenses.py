"""Licence notices in text, by Dice similarity with templates.

Text is lower-cased and reduced to its words, so a notice may be wrapped over
lines or stand inside a paragraph. A template and a run of words are compared by
the pairs of words that follow each other in them: twice the distinct pairs in
common over the number of pairs in both.

A run can reach a similarity of t only if it has at least ``t / (2 - t)`` of the
template's pairs. So it has one of any few more than the rest, and only texts with
one of these, the longest and so mostly rare ones, are cut into words. The best
runs start and end with a pair of the template; no others are tried. Everything is
a DataFrame expression.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Name and notice of common licences.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License v3.0.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "Licensed under the GNU General Public License v2.0."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                     "conditions are met:"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved.", "Confidential and proprietary. All rights reserved."],
}
LEAST_DICE = 0.8


WORD = r"[\p{L}\p{N}]+"


def word_pairs(text: Column) -> Column:
    """All pairs of neighbouring words in order, lower-cased."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)
    return F.transform(F.array(words), lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))),
                                                            F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
                                                            lambda a, b: F.concat_ws(" ", a, b)))[0]


def _telling_pairs(pairs: list[str], least: float) -> set[str]:
    """Pairs of which every run that resembles the template has at least one."""
    distinct = sorted(set(pairs), key=lambda p: (-len(p), p))
    return set(distinct[:len(distinct) - _needed(pairs, least) + 1])


def _needed(pairs: list[str], least: float) -> int:
    """Distinct pairs of the template that a run must have."""
    return max(1, ceil(len(pairs) * least / (2 - least) - 1e-9))


def _any_pair(pairs: set[str]) -> str:
    """A pattern for texts that have one of the pairs."""
    after: dict[str, list[str]] = {}
    for first, second in sorted(p.split(" ") for p in pairs):
        after.setdefault(first, []).append(second)
    return (r"(?<![\p{L}\p{N}])(?:" + "|".join(rf"{first}[^\p{{L}}\p{{N}}]++(?:{'|'.join(seconds)})" for first, seconds in after.items())
            + r")(?![\p{L}\p{N}])")


def _runs(hits: Column, t: Column, least: float) -> Column:
    """For every start the run that resembles template ``t`` most, if it does enough."""
    def from_start(own: Column, a: Column, k: Column) -> Column:
        def grown(part: Column) -> Column:
            fresh = F.transform(part, lambda b, i: F.struct(b["at"].alias("at"), (F.array_position(part["pair"], b["pair"]) == i + 1).cast("int").alias("new")))
            start = F.struct(F.lit(0).alias("common"), F.struct(F.lit(0.0).alias("minus"), F.lit(0).alias("end")).alias("best"))
            return F.aggregate(fresh, start, lambda done, b: F.struct(
                (done["common"] + b["new"]).alias("common"),
                F.least(done["best"], F.struct((-2.0 * (done["common"] + b["new"]) / (b["at"] - a["at"] + 1 + t["size"])).alias("minus"),
                                               b["at"].alias("end"))).alias("best")), lambda done: done["best"])

        enough = F.try_element_at(own, k + t["needed"])["at"] - a["at"] < t["span"]
        best = F.transform(F.array(F.slice(own, k + 1, t["span"])), grown)[0]
        return F.when(enough, F.transform(F.array(best), lambda r: F.struct(
            a["at"].alias("start"), r["end"].alias("end"), r["minus"].alias("minus"), t["license"].alias("license")))[0])

    own = F.filter(hits, lambda h: F.array_contains(t["pairs"], h["pair"]))
    return F.filter(F.transform(F.array(own), lambda o: F.transform(o, lambda a, k: from_start(o, a, k)))[0], lambda r: r["minus"] <= -least)


def _best_of_each_notice(runs: Column, reach: int) -> Column:
    """Runs without a better one that shares half of the shorter of both; at most ``reach`` runs beside a run can touch it."""
    def rank(r: Column) -> Column:
        return F.struct(r["minus"], r["start"] - r["end"], r["license"], r["start"])

    def beaten(r: Column, other: Column) -> Column:
        shared = F.least(r["end"], other["end"]) - F.greatest(r["start"], other["start"]) + 1
        return (2 * shared >= F.least(r["end"] - r["start"], other["end"] - other["start"]) + 1) & (rank(other) < rank(r))

    def alone(all_runs: Column) -> Column:
        kept = F.transform(all_runs, lambda r, k: F.when(~F.exists(
            F.slice(all_runs, F.greatest(k + 1 - reach, F.lit(1)), 2 * reach + 1), lambda other: beaten(r, other)), r))
        return F.filter(kept, lambda r: r.isNotNull())

    return F.transform(F.array(F.array_sort(runs)), alone)[0]


def license_notices(docs: DataFrame, templates: dict[str, list[str]] | None = None, id_col: str = "doc_id", text_col: str = "text",
                    least: float = LEAST_DICE) -> DataFrame:
    """Licences whose template a run of words in a document resembles.

    Returns ``id_col``, ``license``, ``dice`` (the best of the document for this
    licence) and ``pieces`` (how many notices resemble it). Of runs that share half
    of the shorter one, only that which resembles its template most is a notice; on
    ties the longer one, then the first by name. Null and empty texts have none;
    rows that repeat an id count together.
    """
    spark = docs.sparkSession
    given = [(name, notice) for name, notices in (TEMPLATES if templates is None else templates).items() for notice in notices]
    known = spark.createDataFrame(given, "license string, notice string").select("license", word_pairs(F.col("notice")).alias("pairs")).collect()
    known = [r for r in known if r["pairs"]]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if not known:
        return rows.select(F.col("id").alias(id_col), F.lit("").alias("license"), F.lit(0.0).alias("dice"), F.lit(0).cast("long").alias("pieces")).limit(0)

    spans = [int(len(r["pairs"]) * (2 - least) / least + 1e-9) for r in known]
    table = F.array(*[F.struct(F.lit(r["license"]).alias("license"), F.lit(len(r["pairs"])).alias("size"), F.lit(_needed(r["pairs"], least)).alias("needed"),
                               F.lit(span).alias("span"), F.array(*map(F.lit, sorted(set(r["pairs"])))).alias("pairs")) for r, span in zip(known, spans, strict=True)])
    wanted = sorted({p for r in known for p in r["pairs"]})
    telling = set().union(*(_telling_pairs(r["pairs"], least) for r in known))

    def notices(pairs: Column) -> Column:
        hits = F.filter(F.transform(pairs, lambda p, i: F.when(p.isin(wanted), F.struct(i.alias("at"), p.alias("pair")))), lambda h: h.isNotNull())
        runs = F.transform(F.array(hits), lambda h: F.flatten(F.transform(table, lambda t: _runs(h, t, least))))[0]
        return _best_of_each_notice(runs, 2 * max(spans) * len(known))

    found = (rows.where(F.lower("text").rlike(_any_pair(telling)))
             .select("id", F.explode(F.transform(F.array(word_pairs(F.col("text"))), notices)[0]).alias("run")))
    return (found.groupBy("id", F.col("run.license").alias("license")).agg(F.max(-F.col("run.minus")).alias("dice"), F.count(F.lit(1)).alias("pieces"))
            .withColumnRenamed("id", id_col))


def license_notices_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that documents name."""
    return license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
