"""Token files, packing and byte-level BPE against the tokenizer libraries."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from climgrid.llm.byte_bpe import ByteBPE, round_trip_digests
from climgrid.llm.packing import OpenWindows, best_fit, pack_documents
from climgrid.llm.token_files import open_folder, read_token_files, write_token_files
from pyspark.sql import functions as F

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def expected_ids(odd_texts):
    t = Tokenizer.from_file(WORDS)
    t.encode_special_tokens = True
    return [x.ids for x in t.encode_batch([x or "" for x in odd_texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(odd_docs, expected_ids, no_docs):
    files = write_token_files(odd_docs, WORDS, end_id=2, length=64)
    got = {r.doc_id: r for r in read_token_files(files).collect()}
    start = 0
    for doc_id, ids in enumerate(expected_ids):
        ids = [*ids, 2]
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    assert len(got) == len(expected_ids)
    assert read_token_files(write_token_files(no_docs, WORDS, end_id=2)).count() == 0


def test_token_files_hold_equal_sequences(odd_docs, expected_ids):
    stream, real = [], 0
    for row in write_token_files(odd_docs, WORDS, end_id=2, length=64).orderBy("file").collect():
        with pa.memory_map(open_folder(row.path)[1]) as source:
            table = pa.ipc.open_file(source).read_all()
        ids = table["ids"].combine_chunks().flatten().to_numpy()
        mask = table["mask"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        assert len(ids) == 64 * len(table) and mask.sum() == row.n_tokens
        stream.extend(ids[mask].tolist())
        real += row.n_tokens
    assert stream == [i for ids in expected_ids for i in (*ids, 2)] and len(stream) == real


@pytest.mark.parametrize("buffer_tokens", [500, 8_000_000])
def test_packing_keeps_every_id_once(odd_docs, expected_ids, no_docs, buffer_tokens):
    pieces = pack_documents(odd_docs, WORDS, end_id=1, max_length=128, buffer_tokens=buffer_tokens).collect()
    documents, sequences = {}, {}
    for p in pieces:
        assert 0 < p.length <= 128 and len(p.ids) == 4 * p.length
        documents.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    for doc_id, ids in enumerate(expected_ids):
        own = sorted(documents[doc_id], key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == np.array([*ids, 1], "<u4").tobytes()
        assert [p.start for p in own] == list(np.cumsum([0, *[p.length for p in own]])[:-1])
        assert {p.doc_tokens for p in own} == {len(ids) + 1}
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == list(np.cumsum([0, *[p.length for p in own]])[:-1])
        assert own[-1].offset + own[-1].length <= 128
    assert pack_documents(no_docs, WORDS, end_id=1).count() == 0


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(2)
    lengths = np.array([rng.randint(1, 100) for _ in range(800)])
    window, offset, opened = best_fit(lengths, 100)
    room, plain = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fits = [w for w in range(len(room)) if room[w] >= lengths[i]]
        if fits:
            best = min(room[w] for w in fits)
            assert 100 - offset[i] == best
            w = next(w for w in fits if room[w] == best)
        else:
            w = len(room)
            room.append(100)
        room[w] -= lengths[i]
        plain[i] = w
    assert opened == len(room) and np.bincount(window, lengths).max() <= 100
    free = OpenWindows(4)
    free.put(7, 4)
    assert free.take(5 - 1) == (7, 4) and free.take(1) is None


def test_byte_bpe_equals_library(odd_docs, odd_texts, no_docs):
    coder = ByteBPE(RANKS)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    got = {r.doc_id: r for r in round_trip_digests(odd_docs, RANKS).collect()}
    sha = lambda b: hashlib.sha256(b).hexdigest()
    for doc_id, text in enumerate(odd_texts):
        ids = library.encode_ordinary(text or "")
        r = got[doc_id]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha(" ".join(map(str, ids)).encode()), sha((text or "").encode())), text
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdet hino\n.,'") for _ in range(rng.randint(1, 60))) for _ in range(500)]
    for text, digest in zip(words, coder.digest(words)):
        assert digest[1] == sha(" ".join(map(str, library.encode_ordinary(text))).encode())
    assert round_trip_digests(no_docs, RANKS).select(F.count("*")).first()[0] == 0
