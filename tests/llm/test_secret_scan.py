"""Secret scans against plain searches. All passwords, keys and tokens here are made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from invigil.llm import secret_scan

PATTERNS = {
    "assign": re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
                         r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?(?P<rest>[A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile("(?P<rest>AKIA[A-Z0-9]+)"),
    "hex": re.compile("(?P<rest>[0-9a-f]+)"),
}
LEAST = {"assign": 8, "access": 16, "hex": 32}
HOST_TOKEN = "ghp_" + "a1B2c" * 6 + secret_scan.checksum("a1B2c" * 6)

PIECES = ["password", "PassWd", "secret", "token", "API_KEY", "apikey", "AKIA", "akia", "deadbeef", "0123456789abcdef", "ABCDEF0123", "=", ":", " ",
          '"', "'", "x", "İ", "ſ", "K", "é", "💩", "longvalue1", "-", "\n", "ghp_", HOST_TOKEN, HOST_TOKEN[:-1] + "_",
          "ToKen = ", "secret:", "deadbeef" * 4, "AKIA0123456789AB"]


def plain(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in pattern.finditer(text or "") if len(m["rest"]) >= LEAST[kind]]
    return [s for _, _, s in sorted(found)]


def test_scans_equal_plain_searches(spark):
    r = random.Random(11)
    texts = ["".join(r.choices(PIECES, k=r.randint(0, 25))) for _ in range(3000)]
    texts += [None, "", "secret: token: abcdefgh12", "token" + " " * 50_000 + "=" + " " * 50_000 + "x" * 9, "f" * 200_000, "AKIA" * 5 + " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in secret_scan.count_secrets(docs.union(docs)).collect()}
    assert len(found) == len(texts) and any(len(plain(t)) > 2 for t in texts)
    for i, t in enumerate(texts):
        want = plain(t)
        assert [s for s in found[i].spans.split(",") if s and not s.startswith("checked")] == want
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == tuple(sum(s.startswith(k) for s in want) for k in PATTERNS)
        assert found[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()


def test_tokens_count_only_with_a_right_checksum(spark):
    wrong = HOST_TOKEN[:-1] + ("0" if HOST_TOKEN[-1] != "0" else "1")
    assert secret_scan.find_secrets(f"é {HOST_TOKEN}, {wrong}") == [(2, 42, 3)]
    assert secret_scan.find_secrets(HOST_TOKEN + "a") == []


def test_redacted_texts_hold_no_secret(spark):
    text = f"ab token={'0f' * 20} c {HOST_TOKEN}"
    row = spark.createDataFrame([(text,), ("none",), ("",)], "text string")
    masked = [r[0] for r in row.select(secret_scan.redact(F.col("text"), secret_scan.secret_spans(F.col("text")))).collect()]
    assert masked == ["ab [secret] c [secret]", "none", ""]


def test_scan_of_no_documents(spark):
    assert secret_scan.count_secrets(spark.createDataFrame([], "doc_id long, text string, spans string")).count() == 0
