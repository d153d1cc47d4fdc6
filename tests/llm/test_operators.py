"""Corpus operators against brute force on small made-up documents, odd rows included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from vantage.llm import licenses, long_repeats, order_minhash, packing, quality_rules, sentence_pieces, simhash, substring_dedup, token_archive, warc
from vantage.llm.repeats import SHARD_BYTES
from vantage.llm.tokenizing import PieceEncoder, read_tokenizer

# Made-up texts for the tests: passages shared in whole and in part, copies, odd white space.
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdeé", k=4)) for _ in range(60)]
PASSAGE = " ".join(RNG.choices(WORDS, k=40))
TEXTS = [None, "", " \n ", "one", "one"] + [" ".join(RNG.choices(WORDS, k=RNG.randint(5, 60))) for _ in range(20)]
TEXTS += [f"{' '.join(RNG.choices(WORDS, k=i))}\n{PASSAGE[3 * i:]} {' '.join(RNG.choices(WORDS, k=9))}" for i in range(12)]
TEXTS += [TEXTS[12], TEXTS[12] + " end", PASSAGE + "  " + PASSAGE, "x" * 900]
ROWS = [(7 * i % 101, t, "kept") for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, fingerprint string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_words_of_earlier_documents_go(docs):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substring_dedup.removal_digests(docs, 13).collect()}
    seen = set()
    for doc_id, text, _ in sorted(ROWS, key=lambda r: r[0]):
        w = words(text)
        windows = [tuple(w[i : i + 13]) for i in range(len(w) - 12)]
        gone = {i + k for i, x in enumerate(windows) if x in seen for k in range(13)}
        seen.update(windows)
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert got[doc_id] == (len(w), len(gone), sha(kept.encode())), doc_id


def test_bytes_that_occur_elsewhere_go(docs):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in long_repeats.removal_digests(docs, 50).collect()}
    raws = {d: (t or "").encode() for d, t, _ in ROWS}
    count = Counter(b[i : i + 50] for b in raws.values() for i in range(len(b) - 49))
    for doc_id, b in raws.items():
        gone = {i + k for i in range(len(b) - 49) if count[b[i : i + 50]] > 1 for k in range(50)}
        assert got[doc_id] == (len(b), len(gone), sha(bytes(x for i, x in enumerate(b) if i not in gone))), doc_id


def quoting(count, before, after, passage):
    """Made-up texts that quote one passage, each in surroundings of its own."""
    return [" ".join(RNG.choices(WORDS, k=before)) + f" {passage} " + " ".join(RNG.choices(WORDS, k=after)) for _ in range(count)]


def test_bytes_quoted_by_many_fit_any_index(spark, monkeypatch):
    class Bounded(long_repeats.RunIndex):
        def __init__(self, texts, depth):
            assert sum(map(len, texts)) < 1.5 * SHARD_BYTES
            long_repeats_index.__init__(self, texts, depth)

    long_repeats_index = long_repeats.RunIndex
    monkeypatch.setattr(long_repeats, "RunIndex", Bounded)
    raws = [t.encode() for t in quoting(4500, 40, 40, " ".join(RNG.choices(WORDS, k=90)))]
    docs = spark.createDataFrame([(i, b.decode()) for i, b in enumerate(raws)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_removed, r.kept_sha256) for r in long_repeats.removal_digests(docs, 400).collect()}
    windows = [[hash(b[i : i + 400]) for i in range(len(b) - 399)] for b in raws]
    count = Counter(x for each in windows for x in each)
    for doc_id, (b, each) in enumerate(zip(raws, windows)):
        gone = np.zeros(len(b), bool)
        for i, x in enumerate(each):
            if count[x] > 1:
                gone[i : i + 400] = True
        assert got[doc_id] == (gone.sum(), sha(np.frombuffer(b, np.uint8)[~gone].tobytes())), doc_id


def test_words_quoted_by_many_fit_any_automaton(spark, monkeypatch):
    class Bounded(substring_dedup.SuffixAutomaton):
        held = 0

        def add(self, words, rank):
            self.held += sum(map(len, words))
            assert self.held < 1.5 * SHARD_BYTES
            automaton.add(self, words, rank)

    automaton = substring_dedup.SuffixAutomaton
    monkeypatch.setattr(substring_dedup, "SuffixAutomaton", Bounded)
    texts = quoting(30000, 12, 12, " ".join(RNG.choices(WORDS, k=14)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_removed, r.kept_sha256) for r in substring_dedup.removal_digests(docs, 13).collect()}
    seen = set()
    for doc_id, text in enumerate(texts):
        w = text.split()
        each = [tuple(w[i : i + 13]) for i in range(len(w) - 12)]
        gone = {i + k for i, x in enumerate(each) if x in seen for k in range(13)}
        seen.update(each)
        assert got[doc_id] == (len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone).encode())), doc_id


def test_components_of_near_fingerprints(docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {d: int(r.fingerprint, 16) for d, r in got.items()}
    root = {d: d for d in prints}
    for _ in prints:  # spread the smallest id until nothing changes
        root = {a: min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    assert {d: r.component_id for d, r in got.items()} == root
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root.values())


def test_statistics_and_verdicts(spark, docs):
    labels = spark.createDataFrame([(d, 1) for d, _, _ in ROWS], "doc_id long, quality int")
    for r in quality_rules.judge(docs, labels).collect():
        w = words(r.text)
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        count = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if count[x] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w)) and not (r.kept and r.base_failed)


def test_forest_sets_strange_rows_apart():
    ordinary = np.random.default_rng(1).normal(size=(2000, 3))
    forest = quality_rules.IsolationForest.grow(ordinary)
    assert forest.score(np.full((1, 3), 8.0))[0] > np.quantile(forest.score(ordinary), 0.995)


def test_packing_is_gapless_and_near_its_bound(spark):
    lengths = [RNG.randint(1, 100) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long")
    rows = packing.pack(pieces, 100, group_rows=500).collect()
    held = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + r.length
    assert len(rows) == 3000 and max(held.values()) <= 100
    assert len(held) <= 1.02 * packing.lower_bound(np.array(lengths), 100) + 1


def test_archive_round_trip(docs, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    manifest = token_archive.write_archive(docs, str(tmp_path), read_tokenizer(path), end_id=1)
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in token_archive.read_archive(manifest, str(tmp_path)).collect()}
    encoder, start = PieceEncoder(read_tokenizer(path)), 0
    for doc_id, text, _ in sorted(ROWS, key=lambda r: r[0]):
        plain = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert got[doc_id] == (start, np.array(plain, "<u4").tobytes())
        start += len(plain)


def test_warc_revisits_the_largest_page(spark, tmp_path):
    html = {1: "a" * 1200, 2: "b" * 10, 3: "a" * 1200, 4: None, 5: "b" * 10, 9: "a" * 1200}
    pages = spark.createDataFrame([(i, f"http://example.test/{i} x", h) for i, h in html.items()], "page_id long, url string, html string")
    manifest = warc.write_warc(pages, str(tmp_path), "2024-01-01T00:00:00Z", shard_bytes=2000)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_warc(manifest, str(tmp_path)).collect()}
    for i, h in html.items():
        kind = ("revisit", 9) if i in (1, 3) else ("response", None)
        assert got[i] == (*kind, len(h or ""), hashlib.sha1((h or "").encode()).hexdigest())


def test_warc_shards_are_even_and_files_roll(spark, tmp_path):
    """Made-up pages of random letters, which compress little; one id lies far from the others."""
    html = {i: "".join(RNG.choices("abcdefghijklmnop", k=3000)) for i in [*range(200), 10**15]}
    pages = spark.createDataFrame([(i, None, h) for i, h in html.items()], "page_id long, url string, html string").repartition(4)
    manifest = warc.write_warc(pages, str(tmp_path), "2024-01-01T00:00:00Z", shard_bytes=70_000, file_bytes=20_000)
    files = manifest.collect()
    shards = Counter({s: sum(f.records for f in files if f.shard == s) for s in {f.shard for f in files}})
    assert len(shards) >= 10 and max(shards.values()) <= 2 * np.median(list(shards.values()))
    assert max(f.number for f in files) >= 1
    assert all(os.path.getsize(tmp_path / f.name) < 25_000 for f in files)
    assert {r.page_id: r.payload.decode() for r in warc.read_warc(manifest, str(tmp_path)).collect()} == html


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    library, model = SentencePieceProcessor(model_file=path), sentence_pieces.PieceModel.load(path)
    for r in sentence_pieces.decode_column(sentence_pieces.encode_column(docs, model), model).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(r.text or "") and r.decoded == (r.text or "")


def test_licences_by_line_and_over_lines(spark):
    texts = ["Some text.\nReleased under the MIT License.\nMore", "Licensed under the\nApache License, Version 2.0.", "a license", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in licenses.scan(docs).collect()) == [(0, "MIT"), (1, "Apache-2.0")]


BSD_TEXT = """Copyright (c) 2020, Example Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAME = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
"""
MIT_TEXT = """MIT License

Copyright (c) 2020 Example Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
GPL_TEXT = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, {}.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY.
"""
APACHE_TEXT = """Copyright 2020 Example Authors

   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0
"""
CC_TEXT = "This work is licensed under {} Creative Commons Attribution{} 4.0 International License. To view a copy of this license, visit the site."


def test_usual_licence_texts(spark):
    texts = [
        ("BSD-3-Clause", BSD_TEXT + BSD_NAME + BSD_END),
        ("BSD-2-Clause", BSD_TEXT + BSD_END),
        ("MIT", MIT_TEXT),
        ("MIT", "Released under the MIT License."),
        ("GPL-3.0-or-later", GPL_TEXT.format("either version 3 of the License, or\n    (at your option) any later version")),
        ("GPL-3.0-or-later", GPL_TEXT.replace("Foundation, {}", "Foundation;\n    either version 3 of the License, or (at your option) any later version")),
        ("GPL-3.0-only", GPL_TEXT.format("version 3")),
        ("GPL-3.0-only", GPL_TEXT.format("version 3 of the License")),
        ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
        ("Apache-2.0", APACHE_TEXT),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
        ("All-Rights-Reserved", "Some text.\nAll rights reserved.\nMore"),
        ("All-Rights-Reserved", "Copyright 2020 Example Authors. All rights reserved."),
    ]
    for name, term in (("CC-BY-4.0", ""), ("CC-BY-NC-4.0", "-NonCommercial"), ("CC-BY-SA-4.0", "-ShareAlike")):
        texts += [(name, CC_TEXT.format(article, term)) for article in ("a", "the")] + [(name, f"Licensed under {name[:-4].replace('-', ' ', 1)} 4.0.")]
    unwrapped = [(name, "\n\n".join(" ".join(part.split()) for part in t.split("\n\n"))) for name, t in texts]
    for texts in (texts, unwrapped):
        docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
        assert sorted((r.doc_id, r.license) for r in licenses.scan(docs).collect()) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_edited_texts_and_neighbours(docs):
    got = {r.doc_id: r for r in order_minhash.fingerprints_of_edits(docs).collect()}
    ordered = sorted(((d, t or "") for d, t, _ in ROWS), reverse=True)
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        r = got[doc_id]
        assert r.edited_text == text[: len(text) - half] + after[:half] and 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert r.near_edited == 1 or r.fingerprint != r.edited_fingerprint
    assert len({r.fingerprint for r in got.values() if r.doc_id in (21, 28)}) == 1


def test_the_number_of_repeats_counts(spark):
    passage = " ".join(f"w{i}" for i in range(200))
    texts = spark.createDataFrame([(n, " ".join([passage] * 2), " ".join([passage] * n)) for n in (2, 40)], "n int, a string, b string")
    prints = order_minhash.add_fingerprint(order_minhash.add_fingerprint(texts, "a", "of_a"), "b", "of_b")
    got = {r.n: r.near for r in prints.select("n", order_minhash.likeness("of_a", "of_b").alias("near")).collect()}
    assert got[2] == 1 and got[40] < 0.1


def test_empty_tables(spark, tmp_path):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    for result in (substring_dedup.removal_digests(docs), long_repeats.removal_digests(docs), simhash.near_duplicates(docs), quality_rules.judge(docs, labels), licenses.scan(docs), order_minhash.fingerprints_of_edits(docs)):
        assert result.count() == 0
