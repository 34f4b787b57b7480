"""Fill-in-the-middle texts against a plain rearrangement of strings; all texts are made up."""

import hashlib
import re

from cartwise.llm import infilling


def arranged_plainly(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_arranged_and_restored(spark):
    # Signs around which a mark could seem to begin or end, and characters of one to four bytes.
    samples = ["one two, trois été", "<P", "<<S", "a<M>b", "<", ">", "<<>><P<S<M>", "\n\n é\U0001f600x", "x" * 200_000 + "é y", "", None,
               "P>S>M>", "日本語 text 12"]
    rows = [(k, samples[k % len(samples)]) for k in range(400)] + [(None, "a b"), (3, samples[3])]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, output string")
    examples = infilling.fill_in_middle(docs)
    found = examples.collect()
    assert len(found) == len(rows)
    texts = [(k, t or "") for k, t in rows]
    for row, (doc_id, text) in zip(found, texts):
        expected = arranged_plainly("" if doc_id is None else doc_id, text)
        assert (row.doc_id, *tuple(row)[1:6]) == (doc_id, *expected)
        assert row.output_sha256 == hashlib.sha256(expected[-1].encode()).hexdigest()
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    restored = infilling.restore(examples).collect()
    assert [(row.doc_id, row.text) for row in restored] == texts
    assert all(row.restored_sha256 == hashlib.sha256(row.text.encode()).hexdigest() for row in restored)
    assert infilling.restore(infilling.fill_in_middle(docs.limit(0))).count() == 0


def test_cutting_splits_one_descriptor():
    pieces = infilling.cut([(b"abc", 0, 3), (b"xyz", 1, 3)], 4)
    assert infilling.joined(pieces) == b"abcyz" and [infilling.joined([p]) for p in pieces] == [b"abc", b"y", b"z"]
    assert infilling.cut([(b"abc", 0, 3)], 0)[0] == (b"abc", 0, 0)


def test_registered_query_restores_every_document(spark, sf_dir):
    rows = infilling.infilling_digests(spark, sf_dir).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()}
    assert len(rows) == len(texts)
    for row in rows:
        expected = arranged_plainly(row.doc_id, texts[row.doc_id])
        assert tuple(row)[1:5] == expected[:4] and row.output_sha256 == hashlib.sha256(expected[4].encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
