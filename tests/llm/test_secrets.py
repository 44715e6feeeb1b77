"""Spans in made-up texts; none of the credentials here is real."""

import hashlib
import itertools
import re

import pytest

from jamlens.llm.secrets import find_secrets, find_spans, guess_cost


@pytest.mark.parametrize("text, want", [
    ("", []), ("a password for the token", []), ("password=abc", []), ('Password" = "abcdef"', ["assign:0:19"]),
    ("token=token:abcdefg", []), ("API_KEY: x1=y2/z3", ["assign:0:17"]), ("é AKIA" + "A1" * 8, ["access:2:22"]), ("AKIA" + "A1" * 7, []),
    ("x" + "0af" * 8 + "g", ["hex:1:25"]), ("secret:" + "ab12" * 6, ["assign:0:31", "hex:7:31"]),
    ("the password is kX9#vQ2m!Lw7, ok", ["guess:16:28"]), ("the password is Password2024!", []), ("the password is aaaaaaaaaaaa1", []),
    ("the secret is overwhelming", []), ("paſſword=abcdefgh", []),
    ("login password is Xk92mQpL7vT", ["guess:18:29"]), ("API key credentials: Zx81kLm20qQ", ["guess:21:32"]),
    ("bearer QzXwvKpLmTRfGh", ["guess:7:21"]), ("credentials: kTqZvWmRxLpB", ["guess:13:25"]), ("login 83920174650291", ["guess:6:20"]),
    ("login pwd:pass:Xk92mQpL7vT", ["guess:15:26"])])
def test_spans(text, want):
    assert [f"{k}:{a}:{b}" for a, b, k in find_spans(text)] == want


def test_patterns_equal_their_plain_form():
    """Runs found with a least length are the long ones among all runs."""
    for n in range(1, 7):
        for parts in itertools.product(["AKIA", "A" * 9, "0af" * 8, " ", "g", "AKI"], repeat=min(n, 4)):
            text = "".join(parts)
            want = [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
            want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
            assert sorted((k, a, b) for a, b, k in find_spans(text)) == sorted(want)


def test_guess_cost_is_the_least_over_all_segmentations():
    assert guess_cost("") == 0
    assert guess_cost("password") < guess_cost("Password") < guess_cost("p@Ssw0rd1") < guess_cost("kX9#vQ2m")
    assert guess_cost("qwertyuiop") < 4 and guess_cost("z" * 100_000) < 7 and guess_cost("12/05/1999") < 5
    for a, b in itertools.product(["dragon", "x9f", "1999", "aaaa", "asdf"], repeat=2):
        assert guess_cost(a + b) <= guess_cost(a) + guess_cost(b) + 1e-9


def test_every_row_comes_back(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, "password=abcdef " * 50_000, 1)], "doc_id long, text string, secrets int")
    got = sorted((r["doc_id"] or 0, len(r["secrets"])) for r in find_secrets(docs).collect())
    assert got == [(0, 50_000), (1, 0), (1, 0)]
    assert find_secrets(docs.limit(0)).count() == 0
    assert hashlib.sha256(b"").hexdigest() == spark.sql("select sha2(array_join(array(), ','), 256)").first()[0]


def test_words_of_the_documents_are_no_secrets(spark):
    """Made-up credentials; one that every document repeats stays a secret, a rare word that stands elsewhere too is none."""
    docs = spark.createDataFrame([(i, "the token Zylograptheumvik. A zylograptheumvik is here; the secret is wqzjxkvbphgt") for i in range(9)], "doc_id long, text string")
    for r in find_secrets(docs).collect():
        assert [(s["start"], s["end"], s["kind"]) for s in r["secrets"]] == [(70, 82, "guess")]
