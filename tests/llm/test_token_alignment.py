"""Token alignment against a comparison of all token pairs of each text."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from barwise.llm.token_alignment import align, align_tokens, group_names, piece_bytes, rate_links, write_groups
from barwise.llm.byte_bpe import read_ranks

TEXTS = [
    "The cat sat on the mat.", "naïve café 漢字 🎉 x", None, "", " ", "\n\n  two\tlines \n", "<|endoftext|> and <s>", "a▁b",
    "The cat sat on the mat.", "1234567890 " * 50, "end  ", "\x00", "Donaudampfschifffahrtsgesellschaft!!! don't", "x" * 5000,
    "a  b   c\n  d \n e\t f\u00a0 g \u3000h\x1c i\x85 j", "two words ", "it's  they 'll\r\n 's  ", " a", "a \u2581 b", "\u2028 \u2029x y",
]


def spans(ids, token_bytes):
    at, found = 0, []
    for i in ids:
        found.append((at, at + len(token_bytes[i]), i))
        at += len(token_bytes[i])
    return found


def test_alignment_matches_all_pairs(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    bytes_a = {rank: token for token, rank in read_ranks(os.path.join(folder, "byte_bpe_50k.json")).items()}
    bytes_b = piece_bytes(pieces)
    expected, corpus = {}, Counter()
    for doc_id, text in enumerate(TEXTS):
        a = spans(tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, bytes_a)
        b = spans(pieces.encode(text or ""), bytes_b)
        raw = (" " + (text or "")).encode()
        if not text or any(b"".join(t[i] for _, _, i in s) != raw for s, t in ((a, bytes_a), (b, bytes_b))):
            expected[doc_id] = (0, 0, 0, "", Counter())
            continue
        links = Counter((x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1])
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        side = lambda tokens, start, stop: ",".join(str(i) for s, e, i in tokens if start <= s and e <= stop)
        groups = ";".join(f"{side(a, s, e)}|{side(b, s, e)}" for s, e in zip([0, *cuts], cuts))
        expected[doc_id] = (len(a), len(b), len(cuts), groups, links)
        corpus += links
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    aligned = align_tokens(docs)
    rows = {r.doc_id: r for r in aligned.collect()}
    assert {i: (r.n_a, r.n_b, r.n_groups, r.groups, Counter({(k.a, k.b): k.n for k in r.links})) for i, r in rows.items()} == expected
    assert expected[6][0] > 5 and expected[7][0] == 0
    most = Counter()
    for (_, b), n in corpus.items():
        most[b] = max(most[b], n)
    for row in rate_links(aligned).collect():
        links = expected[row.doc_id][4]
        assert row.n_best == sum(n for k, n in links.items() if corpus[k] == most[k[1]])
        assert row.count_sum == sum(n * corpus[k] for k, n in links.items())


def test_tokens_that_overlap_are_linked():
    widths = np.array([0, 1, 2, 3])
    ids = np.array([1, 2, 3, 2, 1]), np.array([3, 1, 2, 1, 2])
    *stops, links = align(*ids, widths, widths)
    assert write_groups(*ids, *stops, group_names(4, 4), 4) == "1,2|3;3|1,2;2,1|1,2"
    assert [divmod(int(x), 1 << 32) for x in links] == [(1, 3), (2, 3), (3, 1), (3, 2), (2, 1), (2, 2), (1, 2)]


def test_empty_table(spark):
    assert rate_links(align_tokens(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
