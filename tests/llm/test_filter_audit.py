"""The audit of filter orders against plain Python, with files in an order that takes counts back."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from sweepledger.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, lang string, part string, id long"


def brute_force(documents: list[tuple], labels: dict) -> dict:
    """``(part, order, step)`` to the seven counts, document by document."""
    smallest: dict[str, int] = {}
    for k, text, *_ in documents:
        smallest[text or ""] = min(smallest.get(text or "", k), k)
    parts: dict[str, list] = {}
    for k, text, lang, *_ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(set(text) & set("#$%&*|")), "E": smallest[text] < k,
        }
        parts.setdefault(lang or "", []).append(({f for f, bad in fails.items() if bad}, *labels.get(k, (0, 0))))
    out, shares = {}, Counter()
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            for step, own in enumerate(order):
                gone = [set(order[:step]) & fails for fails, _, _ in rows]
                removed = [r for r, g in zip(rows, gone, strict=True) if own in r[0] and not g]
                out[part, "".join(order), step + 1] = (
                    sum(own not in r[0] and not g for r, g in zip(rows, gone, strict=True)), len(removed),
                    sum(own in r[0] and bool(g) for r, g in zip(rows, gone, strict=True)), sum(r[0] == {own} for r in rows),
                    sum(r[1] == 1 for r in removed), sum(r[2] == 1 for r in removed),
                )
                shares[part, own] += len(removed)
    return {key: (*counts, shares[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def made_up_documents() -> list[tuple]:
    r = random.Random(6)
    texts = [None, "", "  \n", "ABC DEF", "a # b", *(" ".join(r.choices([f"w{k}" for k in range(r.choice([50, 3000]))] + r.choice([[], ["LOUD"] * 900, ["a|b"] * 30]), k=r.choice([20, 99, 100, 130]))) for _ in range(60))]
    rows = [(k, r.choice(texts), r.choice(["en", "de", None, ""]), "x", 1) for k in range(400)]
    return rows + [(400 + k, "one text\tin very many rows", "en", "x", 1) for k in range(200)] + [rows[7]]


def test_equals_brute_force_when_smaller_ids_come_later(spark, tmp_path):
    documents = made_up_documents()
    labels = {k: (k % 2, k % 3 == 0) for k in range(0, 600, 2)}
    table = spark.createDataFrame(documents, SCHEMA)
    path = str(tmp_path / "documents.parquet")
    for least in (450, 200, 100, 0):  # files with larger ids come first
        most = {450: 10_000, 200: 450, 100: 200, 0: 100}[least]
        table.where(F.col("doc_id").between(least, most - 1)).coalesce(1).write.mode("append").parquet(path)
    marks = spark.createDataFrame([(k, q, int(t), "p") for k, (q, t) in labels.items()] + [(None, 1, 1, "p")], "doc_id long, quality int, toxic int, part string")
    rows = audit_filters(spark, path, marks, str(tmp_path / "audit")).collect()
    assert rows[0].asDict().keys() == {"part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"}
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in rows} == brute_force(documents, labels)
    assert len(rows) == 3 * 600
    changes = spark.read.parquet(str(tmp_path / "audit" / "changes"))
    assert changes.select("batch").distinct().count() > 1 and changes.where("n < 0").count() > 0


def test_no_documents(spark, tmp_path):
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    assert audit_filters(spark, path, spark.createDataFrame([], "doc_id long, quality int, toxic int"), str(tmp_path / "audit")).count() == 0
