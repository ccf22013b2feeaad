"""Packed sequences: nothing lost, no gaps, no overlaps, and few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from corpus import frame, texts
from qaclust.llm.packing import best_fit, pack_documents, plan, reduce_by_dominance


def test_pieces_hold_every_token_in_place(spark):
    rows = texts(6) + [(5000, "<|endoftext|> " * 40 + "a<|endoftext|>b  <|endoftext|>\n"), (5001, "word " * 900)]
    got = pack_documents(frame(spark, rows), capacity=128).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == {doc for doc, _ in rows}
    for doc, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(by_doc[doc], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 128 for r in own[1:])
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 128


def test_reduction_and_best_fit_use_every_length_and_few_sequences():
    rng = random.Random(3)
    for trial in range(40):
        capacity = 50
        counts = dict(Counter(rng.randint(1 + trial % 9, 50) for _ in range(rng.randint(1, 300))))
        left = dict(counts)
        made = reduce_by_dominance(left, capacity) + best_fit(left, capacity)
        used = Counter()
        for lengths, copies in made:
            assert sum(lengths) <= capacity and copies > 0
            for length in lengths:
                used[length] += copies
        assert used == Counter(counts)
        total = sum(copies for _, copies in made)
        assert total <= 11 * -(-sum(k * v for k, v in counts.items()) // capacity) / 9 + 1 + sum(v for k, v in counts.items() if k > 25)
    assert sum(c for _, c in reduce_by_dominance({30: 2, 20: 2}, 50)) == 2
    assert len(plan({}, 50)["length"]) == 0


def test_empty_table(spark):
    assert pack_documents(frame(spark, texts(6)).limit(0)).count() == 0


def test_rows_with_missing_or_repeated_ids_stay_apart(spark):
    rows = [(5, "one two three " * 30), (5, "one two three " * 30), (5, "other"), (None, "other words " * 40), (None, None)]  # made up
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), capacity=32).collect()
    own = defaultdict(list)
    for r in got:
        own[r.doc_id, r.document].append((r.piece, r.start, r.length))
    assert sorted(doc or 0 for doc, _ in own) == [0, 0, 5, 5, 5] and len({document for _, document in own}) == 5
    for pieces in own.values():
        assert [p for p, *_ in sorted(pieces)] == list(range(len(pieces)))
    places = [(r.sequence_id, r.offset) for r in got]
    assert len(set(places)) == len(places)
