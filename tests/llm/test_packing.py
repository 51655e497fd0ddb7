import collections
import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from edgewise.llm import packing
from edgewise.llm.tokens import Encoder

FOLDER = os.environ["TOKENIZER_DIR"]


def reference():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_equal_those_of_the_vocabulary():
    rng = random.Random(8)
    parts = [" ", "  ", "\n", " \n", "\t", " ", "\x1c", "\x85", "　", "don't", "x", "été", "漢字", "12", "...", "<|endoftext|>", "\U0001f600", "'s", "word"]
    encode, ids = Encoder(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")), reference()
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(0, 14)))
        assert encode(text).tolist() == ids(text), repr(text)


def check(rows, texts, capacity):
    ids = reference()
    sequences, found = collections.defaultdict(list), collections.defaultdict(dict)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        found[r["doc_id"]][r["piece"]] = r
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    for i, text in texts.items():
        all_ids, at = ids(text or "") + [0], 0
        assert len(found[i]) == -(-len(all_ids) // capacity)
        for n in range(len(found[i])):
            r = found[i][n]
            assert r["start"] == at and (n == 0 or r["length"] == capacity)
            at += r["length"]
            assert r["ids"] == np.array(all_ids[r["start"] : at], "<u2").tobytes()
            assert r["ids_crc32"] == zlib.crc32(np.array(all_ids[r["start"] : at], "<u4").tobytes())
        assert at == len(all_ids)
    return len(sequences)


def test_packs_every_token_into_few_sequences(spark):
    rng = random.Random(9)
    texts = {i: " ".join(rng.choice(["sun", "moon", "rivers", "été"]) for _ in range(int(rng.paretovariate(0.9) * 12) % 700)) for i in range(900)}
    texts |= {2000: None, 2001: "", 2002: "long " * 5000}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, length int")
    rows = packing.pack(docs, capacity=256, groups=24).collect()
    used = check(rows, texts, 256)
    least = -(-sum(r["length"] for r in rows) // 256)
    assert used <= 1.05 * least + 2
    assert packing.pack(docs.limit(0), capacity=256).count() == 0
    for few in ({1: None}, {1: "long " * 600}, {1: "word " * 100, 2: "word " * 100}):
        rows = packing.pack(spark.createDataFrame(list(few.items()), "doc_id long, text string"), capacity=128).collect()
        check(rows, few, 128)


def test_pipeline_keeps_the_tokens_of_every_row(spark):
    texts = ["sun and moon", "rivers", "", "moon " * 3000]
    docs = spark.createDataFrame([(i, t) for t in texts for i in (7, None)], "doc_id long, text string")
    sequences = collections.defaultdict(list)
    for r in corpus_pipeline.pack(spark, docs, "").collect():
        sequences[r["sequence_id"]].append((r["offset"], bytes(r["ids"])))
    ids = reference()
    packed = np.frombuffer(b"".join(part for s in sequences.values() for _, part in sorted(s)), "<u2")
    assert collections.Counter(packed.tolist()) == collections.Counter(i for t in texts for i in 2 * [*ids(t), 0])
