"""Token alignment against comparing the byte ranges of all token pairs, on small made-up texts."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from vaultkit.llm import token_alignment

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "Über größere Mühen: naïve façades, 漢字 and ελληνικά!",
    "The quick brown fox\n\n  jumps\tover 12345 dogs <|endoftext|> <s> </s> <0x41>",
    None, "", " ", "a", "▁ is rewritten", "é combined", "🙂🙂 smile", "tail  ", "The quick brown fox jumps over the lazy dog.", "word " * 3000,
]


def brute_force(texts, folder):
    """Groups and links from the tokens' byte ranges, with the vocabulary files' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {}  # byte-level letters stand for one byte each
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    for i, byte in enumerate([*printable, *(x for x in range(256) if x not in printable)]):
        letters[chr(byte) if i < len(printable) else chr(256 + i - len(printable))] = byte
    assert ByteLevel().decode(["Ġ"]) == " "

    def spans(tokens):
        at, out = 0, []
        for t in tokens:
            out.append((at, at + len(t)))
            at += len(t)
        return out

    rows, links = [], []
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [token_alignment.piece_bytes(b.id_to_piece(i)) for i in ids_b]
        if not text or b"".join(bytes_a) != b" " + text.encode() or b"".join(bytes_b) != b" " + text.encode():
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        sa, sb = spans(bytes_a), spans(bytes_b)
        ends = sorted({e for _, e in sa} & {e for _, e in sb})
        groups = [
            ",".join(str(i) for i, s in zip(ids_a, sa) if low < s[1] <= high) + "|" + ",".join(str(i) for i, s in zip(ids_b, sb) if low < s[1] <= high)
            for low, high in zip([0, *ends], ends)
        ]
        first = 0
        own = []
        for i, (low, high) in zip(ids_a, sa):
            while sb[first][1] <= low:
                first += 1
            j = first
            while j < len(sb) and sb[j][0] < high:
                own.append((i, ids_b[j]))
                j += 1
        rows.append((len(ids_a), len(ids_b), len(ends), sha256(";".join(groups).encode()).hexdigest()))
        links.append(own)
    counts = Counter(x for own in links for x in own)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [(*r[:3], len(own), sum(counts[x] == best[x[1]] for x in own), sum(counts[x] for x in own), r[3]) for r, own in zip(rows, links)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_alignment_equals_comparing_all_ranges(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "RUN_LINKS", 40)
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r) for r in token_alignment.document_alignments(spark, str(tmp_path), folder).collect())
    assert got == [(i, *r) for i, r in enumerate(brute_force(TEXTS, folder))]
    assert got[0][3] > 5 and got[7][1] == 0


def test_groups_and_links_of_known_ends():
    ends_a, ends_b = np.array([2, 5, 6, 9]), np.array([3, 6, 7, 9])
    cuts = token_alignment.common_cuts(ends_a, ends_b)
    assert [list(c) for c in cuts] == [[3, 4], [2, 4]]
    assert token_alignment.groups_text(np.array([1, 2, 3, 4]), np.array([5, 6, 7, 8]), *cuts, (5, 9), token_alignment.endings((5, 9))) == "1,2,3|5,6;4|7,8"
    a, b = token_alignment.expand_links(ends_a, ends_b, *cuts)
    assert list(zip(a, b)) == [(0, 0), (1, 0), (1, 1), (2, 1), (3, 2), (3, 3)]


def test_empty_table(spark, folder, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_alignment.document_alignments(spark, str(tmp_path), folder).count() == 0
