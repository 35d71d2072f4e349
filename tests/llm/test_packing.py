from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.packing import make_plan, pack_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("size", [128, 2048])
def test_pieces_hold_the_tokenizer_ids_and_fill_sequences(odd_documents, size):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = Counter()
    for row in odd_documents.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % size or size
        bounds = [0, *range(first, len(ids) + 1, size)]
        for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
            wanted[row.doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    got = pack_documents(odd_documents, RANKS, size).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == wanted
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size


def test_few_sequences_are_needed():
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, 2049, 20_000), rng.lognormal(6, 1, 20_000).astype(int).clip(1, 2048), np.full(999, 700)):
        plan = make_plan(np.bincount(lengths, minlength=2049), 2048)
        assert not plan.left.any()
        room = len(lengths) / 2 if (lengths == 700).all() else lengths.sum() / 2048
        assert plan.sequences <= 1.015 * room + 2


def test_empty_table(no_documents):
    assert pack_documents(no_documents, RANKS).count() == 0
