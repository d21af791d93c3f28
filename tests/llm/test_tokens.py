"""Token counts and packing against the tokenizer applied to whole texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoptally.llm.packing import packed_documents, packing_plan
from shoptally.llm.texts import parts
from shoptally.llm.token_counts import token_counts
from shoptally.llm.tokens import PieceEncoder

# Made-up texts around what tokenizers treat specially.
TEXTS = [
    None, "", " ", "\n\n", "a", "It's what they're 'sure' of; isn't it?  Two  spaces, tab\tand\r\n\r\n  lines \n",
    "x<|endoftext|>y <|endoftext|> <|startoftext|>", "é ü    wide　 space  sep \u0085 next",
    "é ö. 한국어 文字、 句。 ok", "3.14 1,000***&&& ### a!!b??c Σας ΣΑΣ İstanbul ǅ", "\x00\x1c a\x1f b", "🙂 🙂🙂 a",
    "the end. " * 3000, "x" * 20000,
]


@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer"])
def test_encoder_equals_whole_texts(request, name):
    definition = request.getfixturevalue(name)
    whole = Tokenizer.from_str(definition)
    rng = random.Random(3)
    alphabet = ["the", "é", " ", " ", "\n", "'s", "'", ".", ",", "<|", "|>", " ", " ", "7", "A", "ß", "!", "*", "́", "日"]
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(600)]
    encoder = PieceEncoder(definition, most=500)
    for size in (64, 4096):
        for part in parts(pa.array(texts), size):
            ids, bounds = encoder.encode(part)
            for i, text in enumerate(texts[part.first:part.last]):
                want = whole.encode(text or "", add_special_tokens=False).ids
                assert ids[bounds[i]:bounds[i + 1]].tolist() == want, text
            assert encoder.counts(part).tolist() == np.diff(bounds).tolist()


def test_token_counts_use_the_cache(spark, word_tokenizer, tmp_path):
    whole = Tokenizer.from_str(word_tokenizer)
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS + TEXTS)] + [(None, "The end.", "x", 1), (3, "a", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, digest string, n_tokens int")
    cache = f"{tmp_path}/cache"
    want = sorted((i or 0, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids))
                  for i, t, _, _ in rows)
    for _ in range(2):
        got = token_counts(docs, word_tokenizer, cache, limit=3000, outer_white_space=False).collect()
        assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got) == want
        assert all(r.over_limit == (r.n_tokens > 3000) for r in got)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({(t or "").strip(" \t\n\x0b\f\r") for t in TEXTS} | {"The end."})
    token_counts(docs.limit(1), word_tokenizer + " ", cache)
    assert spark.read.parquet(cache).select("tokenizer").distinct().count() == 2
    assert token_counts(docs.limit(0), word_tokenizer).count() == 0


def test_packing_is_gapless_and_exact(spark, byte_tokenizer):
    whole = Tokenizer.from_str(byte_tokenizer)
    rng = random.Random(1)
    rows = list(enumerate(TEXTS + [" ".join(rng.choices(["the", "of", "and"], k=rng.randrange(900))) for _ in range(200)]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, sequence_id string").repartition(3)
    got = packed_documents(docs, byte_tokenizer).collect()
    texts, sequences = {}, {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(texts.setdefault(r.doc_id, [])) and r.length == len(ids) <= 1024
        assert r.ids_crc32 == zlib.crc32(bytes(r.ids)) and (r.piece == 0 or r.length == 1024)
        texts[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert texts == {i: whole.encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows}
    for places in sequences.values():
        filled = 0
        for offset, length in sorted(places):
            assert offset == filled
            filled += length
        assert filled <= 1024
    least = -(-sum(map(len, texts.values())) // 1024)
    assert len(sequences) <= 1.05 * least
    assert packed_documents(docs.limit(0), byte_tokenizer).count() == 0


def test_plan_uses_every_piece():
    rng = random.Random(2)
    for trial in range(60):
        capacity = rng.choice([1, 5, 64, 1024])
        counts = {rng.randint(1, capacity): rng.choice([1, 2, 7, 10**6, 10**12]) for _ in range(rng.randrange(40))}
        used = dict.fromkeys(counts, 0)
        for group, n in packing_plan(counts, capacity):
            assert n > 0 and sum(group) <= capacity
            for length in group:
                used[length] += n
        assert used == counts
