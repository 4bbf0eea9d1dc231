"""Byte-level BPE, tokenizer alignment and the conversation trie against direct computations, with odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from quarry.llm import alignment, byte_bpe, prefix_trie
from quarry.llm.encoding import PATTERN, byte_alphabet, read_definition

ODD = [None, "", " ", "\n \n  x", "a▁b", "<|endoftext|> <s> </turn>", "x" * 5_000, "日本 語 🙂\U0001e6c0", "same", "same",
       "tab\tand\r\nbreaks \xa0 here", "'s won't 12,5 %%", "ab" * 3_000 + " end",
       "ends in a blank ", "ends in two  ", "\u2003"]


@pytest.fixture(scope="module")
def texts():
    """Odd texts, then words of random letters, many of them repeated."""
    r = random.Random(5)
    words = ["".join(r.choices("aeinrst ÄéüZ0.\n", k=r.randint(1, 9))) for _ in range(300)]
    return ODD + [" ".join(r.choices(words, k=r.choice([5, 300]))) for _ in range(25)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string").repartition(3)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoding_equals_merging_by_rank_and_decodes(docs, texts):
    ranks = byte_bpe.read_ranks()
    vocabulary = byte_bpe.Vocabulary(ranks)
    merges = tiktoken.Encoding("merges", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == merges.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_vocabulary_needs_every_byte():
    with pytest.raises(ValueError):
        byte_bpe.Vocabulary({b"a": 0})


def test_token_that_no_merge_makes_matches_whole_pieces_only():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"xyz": 257, b"bc": 258}
    matcher = byte_bpe.Matcher(byte_bpe.Vocabulary(ranks))
    merges = tiktoken.Encoding("merges", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("xyz", "xyzabc", "abcbc", "bcab"):
        assert matcher.match(text.encode()) == merges.encode_ordinary(text)


def test_frequent_words_stay_remembered_in_a_small_memory(monkeypatch):
    monkeypatch.setattr(alignment, "MOST_REMEMBERED", 50)
    pair = alignment.TokenPair(read_definition(), alignment.read_pieces())
    encoded, once = collections.Counter(), pair.encode
    monkeypatch.setattr(pair, "encode", lambda units: encoded.update(units) or once(units))
    for k in range(30):
        pair.rows("often " + " ".join(f"rare{k}word{i}" for i in range(20)))
        assert len(pair.known) + len(pair.older) <= 150
    assert encoded[" often"] == 1 and len(encoded) == 601


def test_alignment_equals_ends_found_one_by_one(docs, texts, monkeypatch):
    monkeypatch.setattr(alignment, "ROWS_AT_ONCE", 3)
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_str(read_definition())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = byte_alphabet()

    def pieces(text):
        a = [(i, bytes(alphabet[c] for c in first.id_to_token(i)))
             for i in first.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        return a, b

    want, pairs = {}, collections.Counter()
    for doc_id, text in enumerate(texts):
        a, b = pieces(text) if text else ([], [])
        if text and any(b"".join(x for _, x in side) != f" {text}".encode() for side in (a, b)):
            a, b = [], []
        groups, links, left, right, i, j = [], [], 0, 0, 0, 0
        group = ([], [])
        while i < len(a) or j < len(b):
            if left <= right:
                left += len(a[i][1])
                group[0].append(a[i][0])
                i += 1
            else:
                right += len(b[j][1])
                group[1].append(b[j][0])
                j += 1
            if left == right:
                links.append((group[0][-1], group[1][-1]))
                groups.append("|".join(",".join(map(str, x)) for x in group))
                group = ([], [])
        pairs.update(links)
        want[doc_id] = len(a), len(b), links, ";".join(groups)
    most = collections.Counter()
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)

    aligned = alignment.align_texts(docs, read_definition(), alignment.read_pieces()).cache()
    counts = alignment.link_counts(aligned)
    assert {(r.a_id, r.b_id): r.links for r in counts.collect()} == pairs
    rows = alignment.measure_alignments(aligned, counts).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_a, n_b, links, groups = want[row.doc_id]
        assert tuple(row) == (row.doc_id, n_a, n_b, len(links), len(links), sum(pairs[x] == most[x[1]] for x in links),
                              sum(pairs[x] for x in links), digest(groups) if groups else "")


def expected_nodes(conversations):
    """Every beginning with all its figures, by listing the members of each."""
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((t and t[0] or "", t and t[1] or "") for t in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    below = lambda node: [x for x in members if x[:len(node)] == node]
    children = lambda node: sum(len(x) == len(node) + 1 for x in below(node))
    return sorted((
        min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), children(node),
        sum(not children(x) for x in below(node)),
        sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(node) if x),
        digest(",".join(map(str, sorted(ends[node]))))) for node in members)


@pytest.mark.parametrize("block", [7, 8192])
def test_trie_equals_listed_beginnings(spark, monkeypatch, block):
    """Made-up chats of few different turns, so that many begin alike; small blocks are joined in several levels."""
    monkeypatch.setattr(prefix_trie, "BLOCK_ROWS", block)
    monkeypatch.setattr(prefix_trie, "RUN_IDS", 3)
    r = random.Random(2)
    turns = [("user", "hi"), ("assistant", "hello"), ("user", ""), (None, None), ("user", "日本"), None]
    rows = [(i, r.choices(turns, k=r.choice([0, 1, 2, 2, 5]))) for i in range(90)]
    rows += [(500 + i, [("user", "copy")] * 3) for i in range(20)] + [(900, None), (901, [("a", "b")]), (901, [("a", "b")])]
    df = spark.createDataFrame([(*row, "clash") for row in [*rows, (None, None)]],
                               "conv_id long, turns array<struct<role: string, text: string>>, depth string")
    found = prefix_trie.conversation_trie(df.repartition(4)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected_nodes(rows), key=str)


def test_empty_tables_give_no_rows(spark, docs):
    vocabulary = byte_bpe.Vocabulary(byte_bpe.read_ranks())
    assert byte_bpe.encode_texts(docs.limit(0), vocabulary).count() == 0
    aligned = alignment.align_texts(docs.limit(0), read_definition(), alignment.read_pieces())
    assert alignment.measure_alignments(aligned, alignment.link_counts(aligned)).count() == 0
    none = spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")
    assert prefix_trie.conversation_trie(none).count() == 0
