"""Corpus operators against plain Python versions of what they compute, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from rigledger.llm import decontamination, licenses, lines, packing, repeats, simhash, spots, token_store
from rigledger.llm.tokens import DocumentEncoder, default_vocabulary, encoded

SCHEMA = "doc_id long, text string, row string, label string"


def lowered(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text or ""))


def made_up_texts(seed: int, n: int, parts: list[str], most: int) -> list[tuple[int, str | None]]:
    """Random texts of the given parts, then odd ones: null, empty, blank, repeated and very long."""
    rng = random.Random(seed)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, most))) for _ in range(n)]
    return list(enumerate([*texts, None, "", " \n\t", texts[0], texts[0], texts[1] * 200]))


@pytest.fixture(scope="module")
def make(spark):
    """A table of documents with extra columns whose names the operators use inside."""

    def build(rows):
        return spark.createDataFrame([(i, t, f"r{i}", "x") for i, t in rows], SCHEMA)

    return build


def test_encoder_gives_the_ids_of_the_library():
    parts = ["a", "b1", "x.!!", "é&&&", "--", " ", "  ", "\n", "\t", "'s", ".", "\r", "\n\n", " Word", "<|endoftext|>", "\x1f"]
    texts = [t for _, t in made_up_texts(1, 3000, parts, 9)]
    encoder = DocumentEncoder(default_vocabulary())
    for text, ids in zip(texts, encoder.documents(texts), strict=True):
        assert ids.tobytes() == encoded(encoder.tokenizer, text or "") + bytes(4), text


def test_sequences_hold_every_id_once_without_padding():
    rng = random.Random(2)
    lengths = [rng.choice([1, 3, 100, 1023, 1024, 1025, rng.randint(1, 5000)]) for _ in range(500)]
    sequences = packing.fill_sequences(lengths)
    spans = defaultdict(list)
    for doc, start, n in (piece for s in sequences for piece in s):
        spans[doc].append((start, n))
    for doc, length in enumerate(lengths):
        at = 0
        for start, n in sorted(spans[doc]):
            assert start == at and n > 0
            at += n
        assert at == length
    sizes = [sum(n for _, _, n in s) for s in sequences]
    assert max(sizes) <= 1024 and sum(size & (size - 1) != 0 for size in sizes) <= 1
    assert packing.fill_sequences([]) == []


def test_stored_ids_are_found_by_key(spark, make, scratch_dir):
    rows = made_up_texts(3, 60, ["one ", "two", " ", "\n", "é"], 40)
    root = os.path.join(scratch_dir, "store")
    token_store.write_token_store(make([*rows, (None, "no key"), (5, "again")]), root)
    keys = make([*rows, (None, ""), (777_777, "")])
    found = {r["doc_id"]: r for r in token_store.read_token_store(spark, root, keys).collect()}
    tokenizer = DocumentEncoder(default_vocabulary()).tokenizer
    assert found.keys() == {None, *(i for i, _ in rows)}
    at = found[None]["n_tokens"]
    for i, text in rows:
        texts = sorted([text or "", "again"]) if i == 5 else [text or ""]
        ids = b"".join(encoded(tokenizer, t) + bytes(4) for t in texts)
        assert (found[i]["start"], found[i]["n_tokens"], bytes(found[i]["ids"])) == (at, len(ids) // 4, ids)
        at += len(ids) // 4


def test_perfect_hash_numbers_every_key_once():
    keys = [f"k{i}" for i in range(5000)]
    assert sorted(token_store.PerfectHash.build(keys).numbers(keys)) == list(range(5000))


def test_repeated_lines_stay_in_the_last_document_only(make):
    rng = random.Random(4)
    pool = ["Line %d of some forty characters or more, é" % i for i in range(12)] + ["short", ""]
    texts = ["\n".join(rng.choice([str.upper, str, lambda x: f" {x}\t"])(rng.choice(pool)) for _ in range(4)) for _ in range(40)]
    rows = list(enumerate([*texts, None, ""]))

    def key(line: str) -> str:
        return lowered(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, text in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept), len(every), len(every) - len(kept))
    got = lines.drop_repeated_lines(make(rows)).select("row.doc_id", "kept.*").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected
    assert sum(e[2] for e in expected.values()) > 20


def test_totals_of_lines_go_on_over_many_batches(spark):
    rng = random.Random(14)
    rows = {(i, rng.choice("abcdefghijklmnop") * rng.randint(1, 3)) for i in range(120) for _ in range(3)}
    runs, holders = lines.LineRuns(spark, per_level=2), defaultdict(set)
    for batch in range(7):
        some = [(i, x.encode()) for i, x in rows if i % 7 == batch]
        runs.add(spark.createDataFrame(some, "doc_id long, line binary"))
        for i, x in some:
            holders[x].add(i)
        assert all(len(level) <= 2 for level in runs.levels)
    got = {(bytes(r["line"]), r["n_docs"], r["last_doc"]) for r in runs.repeated(5).collect()}
    assert got == {(x, len(ids), max(ids)) for x, ids in holders.items() if len(ids) >= 5}
    assert 0 < len(got) < len(holders)


def removed_by_force(texts: list[bytes], window: int) -> list[tuple[int, int, bytes]]:
    counts = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if counts[t[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        out.append((sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("largest", [1, 20_000])
def test_every_repeated_string_goes(make, largest):
    rng = random.Random(5)
    pool = ["".join(rng.choice("ab cdé\n") for _ in range(200)) for _ in range(8)]
    texts = []
    for _ in range(60):
        text = list("".join(rng.choice(pool)[rng.randint(0, 90) :] for _ in range(rng.randint(0, 3))))
        for _ in range(min(len(text), 3)):
            text[rng.randrange(len(text))] = rng.choice("xyz")
        texts.append("".join(text))
    texts += ["ab" * 300, "a" * 500, None, "", texts[3]]
    found = repeats.remove_repeated_strings(make(enumerate(texts)), 40, largest).orderBy("row.doc_id").select("found.*").collect()
    expected = removed_by_force([(t or "").encode() for t in texts], 40)
    assert [(r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found] == expected


def test_no_group_of_compared_blocks_grows_with_a_common_passage(make, monkeypatch):
    rng = random.Random(12)
    passage, largest, groups = "".join(rng.choice("abcdefgh ") for _ in range(60)), 10, []
    texts = ["".join(rng.choice("ijklmnop ") for _ in range(50)) + passage + "".join(rng.choice("qrstuvwx ") for _ in range(50)) for _ in range(100)]
    resolved = repeats._resolved

    def watched(blocks, window):
        groups.append(blocks.groupBy("key").count().agg(F.max("count")).first()[0] or 0)
        return resolved(blocks, window)

    monkeypatch.setattr(repeats, "_resolved", watched)
    found = repeats.remove_repeated_strings(make(enumerate(texts)), 40, largest).orderBy("row.doc_id").select("found.*").collect()
    expected = removed_by_force([t.encode() for t in texts], 40)
    assert [(r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found] == expected
    assert max(groups) <= largest


def fingerprint_by_force(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered(text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 3]).encode(), 42) for i in range(max(1, len(found) - 2))] if found else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("largest", [2, 10_000])
def test_close_fingerprints_form_groups(make, largest):
    rng = random.Random(6)
    base = [rng.choice(["lorem", "Ipsum", "dolor", "sit", "é", "7"]) + str(rng.randint(0, 99)) for _ in range(200)]
    texts = []
    for _ in range(60):
        text = list(base)
        text[rng.randrange(200)] = "changed"
        texts.append(" ".join(text))
    rows = list(enumerate([*texts, None, "", "one", "one", "Two words"]))
    marks = {i: fingerprint_by_force(t) for i, t in rows}
    group = {i: i for i in marks}
    for _ in marks:
        for i in marks:
            group[i] = min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3)
    got = simhash.near_duplicate_groups(make(rows), largest=largest).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == marks
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    kept = simhash.one_of_each_group(make(rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values())) and kept.columns[2] == "row"


def test_benchmark_windows_are_all_found(spark, make):
    parts = ["a ", "B ", "c-", "mit ", "É ", "7 ", "x\n", "y "]
    docs = made_up_texts(7, 200, parts, 60)
    rng = random.Random(8)
    items = [(i, " ".join(words(rng.choice(docs[:200])[1])[: rng.randint(0, 14)])) for i in range(30)] + [(30, None)]
    windows = defaultdict(set)
    for item, text in items:
        found = words(text)
        n = min(10, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            windows[tuple(found[i : i + n])].add(item)
    expected = {}
    for doc, text in docs:
        found, hit, by = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(found) - n + 1):
                if same := windows.get(tuple(found[i : i + n])):
                    hit |= set(range(i, i + n))
                    by |= same
        expected[doc] = (len(found), len(hit), sorted(map(str, by)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_hits(make(docs), benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in got} == expected
    clean = decontamination.drop_contaminated(make(docs), benchmark).collect()
    assert sorted(r["doc_id"] for r in clean) == sorted(i for i, e in expected.items() if not e[1])


def notices_by_force(found: list[str]) -> set[str]:
    """Labels of all notices that any run of words of the right length holds enough of; no word is left out beforehand."""
    labels = set()
    for label, notice, must, other in licenses.NOTICES:
        sought, length = set(notice.split()), -(-len(notice.split()) * 5 // 4)
        for i in range(len(found)):
            block = set(found[i : i + length])
            if len(sought & block) >= 0.8 * len(sought) - 1e-9 and set(must.split()) <= block and not set(other.split()) & block:
                labels.add(label)
    return labels


def test_license_phrases_and_notices(make):
    parts = ["gnu General ", "public license ", "CC", " by ", "mit license", "\n", "word ", "All rights reserved.\n", "Apache-License "]
    parts += ["licensed under ", "the ", "Lesser ", "nc 4 0 ", "released ", "this work is ", "version 2.0 "]
    rows = made_up_texts(9, 300, parts, 20)
    for r in licenses.license_labels(make(rows)).collect():
        text = dict(rows)[r["doc_id"]]
        found, places, base = words(text), [], set()
        for phrase, label in licenses.PHRASES.items():
            sought = phrase.split()
            at = [i for i in range(len(found)) if found[i : i + len(sought)] == sought]
            places += at
            base |= {label} if at else set()
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (
            len(found), len(places), min(places, default=None), max(places, default=None)
        )
        more = notices_by_force(found)
        assert (r["base"], r["labels"]) == (sorted(base), sorted(base | more))


def test_notices_are_found_as_they_are_wrapped(make):
    texts = {
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "mpl": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL",
        "mit": "# Permission is hereby granted, free of charge, to any person obtaining a copy\n#\n# of this software and associated",
        "": "All of the\nseats are reserved.\n" + "The rights of way are old.\n" * 9,
    }
    got = licenses.license_labels(make(enumerate(texts.values()))).orderBy("doc_id").collect()
    assert [",".join(r["labels"]) for r in got] == list(texts)
    assert [r["score"] >= 0.8 for r in got] == [True, True, True, False]


def test_each_notice_gets_its_own_label_only(make):
    notices = [(label, text) for label, text, _, _ in licenses.NOTICES if label != "cc-by-nc"] + [
        ("gpl", "This work is licensed under the GNU General Public License, version 3."),
        ("cc-by", "Licensed under CC BY 4.0"),
        ("cc-by,cc-by-nc", "Licensed under CC BY-NC 4.0."),
        ("mit", "Permission is herewith granted, free of charge, to any person obtaining a copy of this software"),
        ("cc-by,cc-by-nc", "Text: CC BY. Pictures: licensed under CC BY-NC 4.0."),
        ("apache", "Released under the Apache License"),
        ("", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ]
    got = licenses.license_labels(make((i, text) for i, (_, text) in enumerate(notices))).orderBy("doc_id").collect()
    assert [(",".join(r["labels"]), text) for r, (_, text) in zip(got, notices, strict=True)] == notices


def test_edited_fingerprints_use_the_next_document(make):
    rows = made_up_texts(10, 50, ["the ", "house ", "Garden ", "der ", "é", ". ", "river "], 80)
    texts = dict(rows)
    order = sorted(texts)
    got = spots.edited_fingerprints(make(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        text, after = texts[r["doc_id"]] or "", texts[order[(order.index(r["doc_id"]) + 1) % len(order)]] or ""
        n = len(text)
        edited = text[: n - n // 4] + after[: n // 4]
        assert (r["n_chars"], r["edited_sha256"]) == (n, hashlib.sha256(edited.encode()).hexdigest())
        one, two = ({f[i : i + 8] for i in range(0, len(f), 8)} for f in (r["fingerprint"], r["edited_fingerprint"]))
        assert r["near_edited"] == pytest.approx(len(one & two) / len(one | two) if one | two else 1.0)


def test_greek_capitals_are_compared_as_they_stand(spark, make):
    """Only A-Z change case: a sigma must not depend on what follows it."""
    item = [f"ΛΟΓΟΣ{chr(913 + i)}Σ" for i in range(11)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert decontamination.benchmark_hits(make([(1, ".".join(item))]), benchmark).first()["n_hit"] == 11


def test_next_documents_are_found_with_many_partitions(spark, make):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3000")
    try:
        rows = spots.with_next_document(make([(i, str(i)) for i in range(4000)]), lambda a, b: (f"{a},{b}",), "pair string").select("pair")
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert "MapInArrow" in plan
    rows = spots.with_next_document(make([(i, str(i)) for i in range(400)]), lambda a, b: (f"{a},{b}",), "pair string")
    assert {r["pair"] for r in rows.collect()} == {f"{i},{(i + 1) % 400}" for i in range(400)}


def test_empty_tables_give_empty_results(spark, make):
    empty = make([]).where("false")
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    for result in (
        lines.drop_repeated_lines(empty),
        packing.pack_documents(empty),
        repeats.remove_repeated_strings(empty),
        licenses.license_labels(empty),
        spots.edited_fingerprints(empty),
        simhash.near_duplicate_groups(empty),
        decontamination.benchmark_hits(empty, benchmark),
    ):
        assert result.count() == 0


def test_packed_pieces_carry_their_ids(make):
    rows = made_up_texts(11, 40, ["some ", "text ", "é", "\n"], 900)
    pieces = packing.pack_documents(make(rows)).withColumn("crc", F.crc32("ids")).collect()
    tokenizer = DocumentEncoder(default_vocabulary()).tokenizer
    places = defaultdict(list)
    for p in pieces:
        ids = encoded(tokenizer, dict(rows)[p["doc_id"]] or "") + bytes(4)
        assert p["doc_tokens"] == len(ids) // 4
        assert p["crc"] == zlib.crc32(ids[4 * p["start"] : 4 * (p["start"] + p["length"])])
        places[p["sequence_id"]].append((p["offset"], p["length"]))
    for sequence in places.values():
        at = 0
        for offset, length in sorted(sequence):
            assert offset == at
            at += length
        assert at <= 1024
