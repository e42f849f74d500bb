"""Chat windows, packing, neighbour search and the pipeline."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chainscope.llm import chat, neighbours, packing
from tests.llm.helpers import ODD, clashing, sha, table

TURNS = "conv_id long, turn long, role string, text string"


def made_up_turns():
    """Made-up conversations with markers in texts, nulls, ties and a long one."""
    rng = random.Random(4)
    marks = ["</s>", "[INST] ok [/INST]", "<s\\>", "[ROLE\\\\]", "[TURN", "a", "é\n", " ", "]"]
    turns = [(1, i, rng.choice(["user", "assistant", "tool", "[ROLE]", None]), "".join(rng.choices(marks, k=6))) for i in range(40)]
    turns += [(2, 0, "system", "be kind"), *[(2, i, "user" if i % 2 else "assistant", "word " * rng.randrange(300)) for i in range(1, 700)]]
    return turns + [(3, None, "user", None), (3, 0, "user", "x"), (3, 0, "user", "x"), (None, 1, "assistant", "y"), (4, 0, "system", "s")]


def test_windows_hold_each_turn_once(spark):
    turns = made_up_turns()
    windows = chat.format_conversations(clashing(table(spark, turns, TURNS), "window", "tokens"), 1024, 128)
    want = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: (str(t[0]), -1 if t[1] is None else t[1], t[2] or "", t[3] or "")):
        want[conv].append((role or "", text or ""))
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    assert got.keys() == want.keys()
    for conv, said in want.items():
        trained = "".join(text for role, text in said if role == "assistant")
        assert got[conv].n_turns == len(said)
        assert got[conv].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in said))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(trained), sha(trained))
    rows = windows.where("conv_id = 2").collect()
    assert len(rows) > 50 and all(r.tokens <= 1024 for r in rows)
    assert all(r.text.startswith("[ROLE]system[/ROLE]be kind[/TURN]") for r in rows)
    assert sum(r.tokens for r in rows) / len(rows) > 512
    assert chat.format_conversations(table(spark, [], TURNS)).count() == 0


def test_a_long_system_turn_leaves_no_room_for_history(spark):
    # A made-up conversation.
    turns = [(1, 0, "system", "s" * 1800)] + [(1, i, "user" if i % 2 else "assistant", "x" * 300) for i in range(1, 40)]
    windows = chat.format_conversations(table(spark, turns, TURNS), 1024, 256).collect()
    assert len(windows) > 10 and all(w.tokens <= 1024 for w in windows)


def test_pieces_are_the_tokenizer_s(spark):
    texts = ["It's a.b, c... 12,3 ½", "İstanbul ΣΑΣ Σ. ß ŉ. <|endoftext|>", "a  b\r\n\tc", "word " * 5000, "", None]
    path = packing.word_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    got = defaultdict(list)
    for r in packing.tokenise(table(spark, list(enumerate(texts))), path).orderBy("doc_id", "piece").collect():
        assert r.length == len(r.ids) // 4 <= 2048 and r.start == len(got[r.doc_id])
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for i, text in enumerate(texts):
        assert got[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_sequences_are_gapless_and_few(spark):
    rng = random.Random(6)
    rows = [(None, rng.choice([100, 37, 61, rng.randrange(1, 101)])) for _ in range(3000)]
    packed = packing.pack(clashing(table(spark, rows, "doc_id long, length long"), "offset"), 100, per_partition=300)
    sequences = defaultdict(list)
    for r in packed.collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(n for s in sequences.values() for _, n in s) == sorted(n for _, n in rows)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    # Partitions this small can't match all sizes that would fit each other.
    bound = packing.sequences_needed(np.array([n for _, n in rows]), 100)
    assert bound <= len(sequences) <= 1.03 * bound
    assert packing.pack(table(spark, [], "doc_id long, length long")).count() == 0


def test_packed_sequences_hold_the_token_ids(spark):
    path = packing.word_tokenizer()
    texts = {1: "one two three", 2: "word " * 5000, 3: None}
    sequences, pieces = defaultdict(dict), []
    for r in packing.pack_documents(table(spark, list(texts.items())), path).collect():
        sequences[r.sequence_id][r.offset] = np.frombuffer(r.ids, "<u4").tolist()
        pieces.append((r.doc_id, r.piece, r.sequence_id, r.offset, r.length))
    joined = {s: [i for _, ids in sorted(parts.items()) for i in ids] for s, parts in sequences.items()}
    got = defaultdict(list)
    for doc_id, _, sequence, offset, length in sorted(pieces):
        got[doc_id] += joined[sequence][offset : offset + length]
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in texts.items():
        assert got[doc_id] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_bounds_never_exceed_what_is_needed():
    rng = np.random.default_rng(3)
    for _ in range(200):
        lengths = rng.integers(1, 31, rng.integers(1, 30))
        assert packing.sequences_needed(lengths, 30) <= packing.best_fit(lengths, 30)[0].max() + 1
    assert packing.sequences_needed(np.array([16, 16, 16]), 30) == 3


@pytest.mark.parametrize("shard_size", [8192, 300])
def test_neighbours_recall_and_odd_vectors(spark, shard_size):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:600] = vectors[100]  # one vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16), (9400, [1.0, 2.0])]
    df = table(spark, rows + odd, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    df = df.union(df.where("vec_id % 50 = 0"))  # rows that occur twice
    asked = df.where("vec_id % 100 = 0")
    for r in neighbours.nearest(clashing(df, "size"), asked, shard_size=shard_size).collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 100))
    hits = 0
    for query, found in got.items():
        far = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(3000), far)) if i != query][:10]
        hits += len({v for _, v, _ in found} & set(want))
        assert [r for r, _, _ in sorted(found)] == list(range(1, 11))
        assert all(score == far[v] for _, v, score in found)
    assert hits >= 0.9 * 10 * len(got)
    assert neighbours.nearest(df.where("false"), df).count() == 0


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = clashing(table(spark, ODD), "source").selectExpr("doc_id", "text", "'en' AS lang", "source", "1L AS n_chars")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert sorted({r.doc_id for r in docs.collect()}) == [1, 4, 6, 8, 9]
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.count() > 0 and {"ids", "sequence_id", "offset"} <= set(packed.columns)
    assert os.path.isfile(packing.word_tokenizer())
