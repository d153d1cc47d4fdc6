"""The whole corpus pipeline against a plain Python version of its stages."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from vantage.llm.simhash import simhash

SCHEMA = "doc_id long, text string, n_words string"
WINDOW = 13


def sequences_of(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def good(text):
    """At least 50 words, at most half of them in repeated three-word windows."""
    w = (text or "").split()
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    repeated = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
    return len(w) >= 50 and 2 * len(repeated) <= len(w)


def without_near_copies(texts):
    """Of each group linked by fingerprints at most four bits apart, the smallest id."""
    prints, left, kept = {d: simhash(t, 4) for d, t in texts.items()}, sorted(texts), {}
    while left:
        first, left = left[0], left[1:]
        kept[first], todo = texts[first], [first]
        while todo:
            one = todo.pop()
            near = [d for d in left if (prints[d] ^ prints[one]).bit_count() <= 4]
            todo, left = todo + near, [d for d in left if d not in near]
    return kept


def without_passages(texts):
    """Words outside all windows that start in an earlier document; unchanged texts keep their white space."""
    seen, kept = set(), {}
    for d, text in sorted(texts.items()):
        w = text.split()
        windows = [tuple(w[i : i + WINDOW]) for i in range(len(w) - WINDOW + 1)]
        gone = {i + k for i, x in enumerate(windows) if x in seen for k in range(WINDOW)}
        seen.update(windows)
        if len(gone) < len(w):
            kept[d] = " ".join(x for i, x in enumerate(w) if i not in gone) if gone else text
    return kept


def test_sequences_hold_the_ids_of_what_the_stages_keep(spark, tmp_path):
    # Texts made up for the test: short, repetitive, copied, near copied, quoting a passage, and one over many sequences.
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghi", k=5)) for _ in range(3000)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    plain = [" ".join(rng.choices(vocabulary, k=rng.randint(50, 300))) for _ in range(25)]
    texts = [None, "", "too short", "a b c " * 40, *plain, plain[3], plain[4] + " end", plain[5].replace(" ", "  ")]
    texts += [f"{' '.join(rng.choices(vocabulary, k=60 + i))} {passage}\nlast" for i in range(6)]
    texts += [" ".join(rng.choices(vocabulary, k=4000))]
    rows = [(11 * i % 97, t, f"kept {i}") for i, t in enumerate(texts)]

    sequences = sequences_of(spark, tmp_path, rows).collect()
    pieces = {}
    for s in sequences:
        at = 0
        for p in s.pieces:
            assert p.offset == at
            at += p.length
            ids = [int.from_bytes(s.ids[2 * i : 2 * i + 2], "little") for i in range(p.offset, at)]
            pieces[p.doc_id, p.piece] = p.start, ids
        assert at == s.length == len(s.ids) // 2 <= 2048
    found = {}
    for (doc, _), (start, ids) in sorted(pieces.items()):
        assert start == len(found.setdefault(doc, []))
        found[doc] += ids

    wanted = without_passages(without_near_copies({d: t for d, t, _ in rows if good(t)}))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert found == {d: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for d, t in wanted.items()}
    assert 25 < len(found) < len(texts) - 5 and len(sequences) <= sum(map(len, found.values())) // 2048 + 2


def test_ids_too_wide_are_refused():
    ids = (65_535).to_bytes(4, "little")
    assert corpus_pipeline.packing.narrowed(ids, 2) == b"\xff\xff" and corpus_pipeline.packing.narrowed(b"", 2) == b""
    with pytest.raises(ValueError, match="65536"):
        corpus_pipeline.packing.narrowed(ids + (65_536).to_bytes(4, "little"), 2)


def test_columns_named_like_statistics_stay(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "mine"), (2, "short", "gone"), (None, text, None)], SCHEMA)
    kept = corpus_pipeline.quality_rules.accepted(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, text, "mine"), (None, text, None)]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (1, "", None), (None, " ", "x")]])
def test_nothing_to_pack(spark, tmp_path, rows):
    assert sequences_of(spark, tmp_path, rows).count() == 0
