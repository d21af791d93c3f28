"""Alignment of two tokenizers against a comparison of all tokens of whole texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptally.llm.token_alignment import aligned_tokens, gallop

# Made-up texts with what either tokenizer treats specially.
TEXTS = [
    None, "", " ", "  ", "a", " a  b ", "\n\nline\n next\t tab \r\n", "x<|endoftext|>y <s> <unk> <0x41>", "▁ under",
    "é ü  wide　 space", "한국어 文字、 句。 ok", "🙂 🙂🙂 a\x00b", "unbelievably misaligned tokenization, 3.14159!",
    "the end. " * 500, "x" * 5000, "naïve coöperation's",
]


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for
    themselves, the others for the characters from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


def spans(ids, pieces):
    out, at = [], 0
    for i, piece in zip(ids, pieces):
        out.append((i, at, at + len(piece)))
        at += len(piece)
    return out


def whole_alignments(texts, a, b):
    """Per text: spans of A and B tokens, or none."""
    alphabet = byte_alphabet()
    out = []
    for text in texts:
        if not text:
            out.append(([], []))
            continue
        found = a.encode(" " + text, add_special_tokens=False)
        in_a = spans(found.ids, [bytes(alphabet[x] for x in t) for t in found.tokens])
        ids = b.encode(text)
        pieces = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                  b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        same = b"".join(pieces) == (" " + text).encode()
        out.append((in_a, spans(ids, pieces)) if same else ([], []))
    return out


def expected(texts, a, b):
    found = whole_alignments(texts, a, b)
    links = [[(x, y) for x, s, e in in_a for y, s2, e2 in in_b if s < e2 and s2 < e] for in_a, in_b in found]
    counts = Counter(x for some in links for x in some)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    rows = []
    for (in_a, in_b), some in zip(found, links):
        ends = sorted({e for _, _, e in in_a} & {e for _, _, e in in_b})
        groups = [[",".join(str(i) for i, s, e in side if first <= s and e <= last) for side in (in_a, in_b)]
                  for first, last in zip([0, *ends], ends)]
        text = ";".join("|".join(x) for x in groups)
        rows.append((len(in_a), len(in_b), len(groups), len(some), sum(counts[x] == best[x[1]] for x in some),
                     sum(counts[x] for x in some), hashlib.sha256(text.encode()).hexdigest() if in_a else ""))
    return rows


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as file:
        return file.read()


def test_gallop_finds_the_first_end():
    rng = random.Random(1)
    for _ in range(300):
        ends = sorted(rng.sample(range(1, 200), rng.randrange(1, 40)))
        targets = [rng.randrange(ends[-1] + 1) for _ in range(20)]
        want = [next(i for i, x in enumerate(ends) if x >= target) for target in targets]
        firsts = [rng.randrange(i + 1) for i in want]
        assert gallop(np.array(ends), np.array(targets), np.array(firsts)).tolist() == want


@pytest.mark.parametrize("most_pairs", [4_000_000, 100])
def test_alignment_equals_all_pairs_of_whole_texts(spark, byte_tokenizer, model, most_pairs):
    rng = random.Random(5)
    alphabet = ["the", "é", " ", " ", " ", "\n", "'s", ".", "token", "iz", "7", "A", "ß", "***", "日", " ", "un"]
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(50))) for _ in range(150)] + ["a", "a"]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(None, "the end", 1), (3, "  ", 1)]
    whole = Tokenizer.from_str(byte_tokenizer)
    whole.encode_special_tokens = True
    want = expected([t for _, t, _ in rows], whole, SentencePieceProcessor(model_proto=model))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_links int").repartition(3)
    got = aligned_tokens(docs, byte_tokenizer, model, most_pairs).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((i, *x) for (i, _, _), x in zip(rows, want)), key=repr)


def test_no_documents(spark, byte_tokenizer, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert aligned_tokens(docs, byte_tokenizer, model).count() == 0
