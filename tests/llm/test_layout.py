"""Packing, sharding and mixing: exact round trips and stated laws over small odd rows."""

import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starledger.llm.jobs import vocabulary
from starledger.llm.mixing import mix, mixing_targets
from starledger.llm.packing import cut_lengths, load_encoder, pack
from starledger.llm.sharding import shuffle_into_shards
from starledger.llm.simhash import drop_near_duplicates
from starledger.session import job_folder

from .helpers import documents, odd_rows


def test_pieces_hold_every_token_once_and_fill_sequences(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = odd_rows()
    expected = Counter((d, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 0)) for d, t, *_ in rows)
    pieces = pack(documents(spark).coalesce(1), vocabulary()).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.tokens, dtype="<u4")
        assert len(ids) == p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id, p.doc_tokens].append((p.start, tuple(ids.tolist())))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 1024
    once = {(d, len(ids)): ids for (d, ids), n in expected.items() if n == 1}
    for (d, n), ids in once.items():
        assert [i for _, part in sorted(texts[d, n]) for i in part][:n] == list(ids)
    assert sum(p.length for p in pieces) == sum(n * len(ids) for (_, ids), n in expected.items())
    assert pack(documents(spark, []), vocabulary()).count() == 0


def test_cuts_add_up_and_waste_little():
    for tokens in range(1, 5000):
        lengths = cut_lengths(tokens, 1024)
        assert sum(lengths) == tokens and min(lengths) > 0 and len(lengths) <= tokens // 1024 + 3
    waste = [1024 / (1024 // n) - n for t in range(1, 1024) for n in cut_lengths(t, 1024)]
    assert sum(waste) / 1023 < 0.02 * 1024


def test_shards_hold_every_row_once_with_equal_counts(spark):
    rows = odd_rows()
    sharded = shuffle_into_shards(documents(spark), job_folder(spark, "test"), shards=7).collect()
    assert Counter(tuple(r)[:5] for r in sharded) == Counter(rows)
    slots = defaultdict(list)
    for r in sharded:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shuffle_into_shards(documents(spark, []), job_folder(spark, "test")).count() == 0


def test_targets_share_by_weight_and_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), ("d", 0), (None, 90)], "source string, source_size long")
    found = {r.source: r.target for r in mixing_targets(sizes).collect()}
    # a and the null source stop at three times their size; the rest, 1800, is shared 2 to 1.
    assert found == {"a": 30.0, "d": 0.0, None: 270.0, "b": 1200.0, "c": 600.0}


def test_targets_match_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    for _ in range(6):
        sizes = {f"s{i:02}": int(n) for i, n in enumerate(rng.integers(0, 10 ** rng.integers(1, 6), rng.integers(1, 12)))}
        weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
        target, free, rest = {}, set(sizes), float(sum(sizes.values()))
        while free:
            share = rest / sum(weights[s] for s in free)
            full = {s for s in free if share * weights[s] >= 3 * sizes[s]}
            target |= {s: 3.0 * sizes[s] for s in full} if full else {s: share * weights[s] for s in free}
            rest -= sum(3 * sizes[s] for s in full)
            free = free - full if full else set()
        found = mixing_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert all(abs(r.target - target[r.source]) < 1e-6 for r in found) and len(found) == len(sizes)


def test_mix_comes_near_every_target_and_agrees_with_itself(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), "en", "big" if i % 3 else f"s{i % 5}", 0) for i in range(900)] + odd_rows()
    mixed = mix(documents(spark, rows)).collect()
    taken, most, target = Counter(), Counter(), {}
    for r in mixed:
        assert 0 <= r.repeats <= 3
        taken[r.source] += r.size * r.repeats
        most[r.source] = max(most[r.source], r.size)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= most[s] for s in target)
    assert abs(sum(target.values()) - sum(r.size for r in mixed)) < 1e-3
    assert Counter(map(str, mixed)) == Counter(map(str, mix(documents(spark, rows).repartition(5)).collect()))
    assert mix(documents(spark, [])).count() == 0


def test_a_source_without_words_keeps_its_target(spark):
    rows = [(i, t, "en", "blank", 0) for i, t in enumerate([None, "", " \t\n", None])] + [(i, "some words " * i, "en", "full", 0) for i in range(10, 20)]
    found = mix(documents(spark, rows)).where("source = 'blank'").select("size", "source_size", "target", "repeats").collect()
    assert [tuple(r) for r in found] == [(0, 0, 0.0, 1)] * 4


def test_columns_with_clashing_names_are_kept(spark):
    names = ["bucket", "position", "row", "place", "start", "whole", "threshold", "left", "at_edge", "hash", "words", "component_id", "copies"]
    table = documents(spark).withColumns({name: F.lit(name) for name in names})
    for found in (mix(table), shuffle_into_shards(table, job_folder(spark, "test")), drop_near_duplicates(table, 3, 3)):
        assert set(table.columns) <= set(found.columns)
        assert found.where(" and ".join(f"`{name}` = '{name}'" for name in names)).count() == found.count() > 0


def test_ids_are_those_of_the_tokenizers_library():
    encoder, tokenizer = load_encoder(vocabulary()), Tokenizer.from_file(vocabulary())
    rng = np.random.default_rng(1)
    texts = ["hello <|endoftext|> world", "<|endoftext|><|endoftext|>", "a <|endoftext | >", "it's we'll  DON'T \n\n x ", " " * 2_000_000, "x" + "\n " * 700_000 + "y"]
    for _ in range(300):
        texts.append("".join(map(chr, rng.choice([*range(1, 0xD800), *range(0xE000, 0x11000), *range(0x1F300, 0x1F700)], 30))))
        texts.append("".join(rng.choice(list("ab1 '\n\t é漢.,"), 40)))
    for text in texts:
        assert encoder.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:50]
