"""Licence notices against a plain comparison of every run of words with every template."""

import os
import re
import textwrap

import pytest

from jamlens.llm.licenses import TEMPLATES, license_notices


def pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def brute_force(rows, least=0.8):
    known = [(name, pairs(t)) for name, notices in TEMPLATES.items() for t in notices]
    out = {}
    for i, text in rows:
        p, runs = pairs(text or ""), []
        for name, t in known:
            for a in (a for a in range(len(p)) if p[a] in t):
                part = p[a:a + 2 * len(t)]
                score, end = min((-2 * len({*part[:n]} & {*t}) / (n + len(t)), a + n) for n in range(1, len(part) + 1))
                if -score >= least:
                    runs.append((score, a - end, name, a, end))
        for r in runs:
            if not any(o < r and 2 * (min(r[4], o[4]) - max(r[3], o[3])) >= min(-r[1], -o[1]) for o in runs):
                best, n = out.get((i, r[2]), (0, 0))
                out[i, r[2]] = (max(best, -r[0]), n + 1)
    return out


def test_equals_brute_force(spark):
    rows = [(r[0], r[1]) for r in spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
            .select("doc_id", "text").collect()]
    rows += [(10_000, None), (10_001, ""), (10_002, "\n\n"), (10_003, "all RIGHTS -- reserved\r\n" * 3), (10_004, TEMPLATES["MIT"][3].replace(", ", ",\n")),
             (10_005, "reserved"), (10_006, "word " * 300_000), (10_003, "All rights reserved")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, license int")
    got = {(r["doc_id"], r["license"]): (r["dice"], r["pieces"]) for r in license_notices(frame).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys() and len(got) > 20
    assert all(got[k] == pytest.approx(want[k]) for k in got)


def test_wrapped_and_inline_notices(spark):
    """Made-up files: a licence wrapped at 80 columns, a header above code, and a notice inside a sentence."""
    mit = "MIT License\n\nCopyright (c) 2020 A. Body\n\n" + textwrap.fill(TEMPLATES["MIT"][3], 80) + "\n\nThe above copyright notice shall be included in all copies."
    header = "".join(f"# {line}\n" for line in textwrap.wrap(TEMPLATES["GPL-3.0"][2], 70)) + "\nimport os\n\n\ndef run(path):\n    return os.listdir(path)\n"
    docs = spark.createDataFrame([(1, mit), (2, header), (3, "It was written by three people. Licensed under CC BY 4.0. They live in Rome.")], "doc_id long, text string")
    got = {(r["doc_id"], r["license"]): (r["dice"], r["pieces"]) for r in license_notices(docs).collect()}
    assert {k: n for k, (_, n) in got.items()} == {(1, "MIT"): 1, (2, "GPL-3.0"): 1, (3, "CC-BY-4.0"): 1}
    assert all(dice > 0.9 for dice, _ in got.values())


def test_no_rows_and_no_templates(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.")], "doc_id long, text string")
    assert license_notices(docs.limit(0)).count() == 0
    assert license_notices(docs, {}).count() == 0
