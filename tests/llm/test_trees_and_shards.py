"""Shards, hash tree and conversation trie against plain Python."""

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from hourcast.llm import manifest, queries, sharding, trie


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def crc(value):
    return zlib.crc32(str(value).encode())


# -- shards


def test_documents_fill_shards_evenly(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    rows = queries.sharded_documents(spark, small_dir).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t.encode()) + 1, crc(t)) for i, t in texts.items()}
    slots, loads = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert sorted(loads) == list(range(8))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(loads.values()) - min(loads.values()) <= max(r.size for r in rows)


def _loads(sizes, slot_map):
    loads = defaultdict(int)
    for slot, shard in slot_map.items():
        loads[shard] += sizes[slot]
    return loads


def test_rebalancing_moves_few_slots(spark, tmp_path):
    dice = random.Random(5)
    sizes = {slot: dice.randint(50, 150) for slot in range(512)}
    table = spark.createDataFrame(list(sizes.items()), "virtual_slot int, bytes long")
    found = lambda df: {r.virtual_slot: r.shard for r in df.collect()}
    sharding.write_map(sharding.rebalanced(table, 4), str(tmp_path), 1)
    first = found(sharding.read_map(spark, str(tmp_path), 1))
    assert found(sharding.rebalanced(table, 4, sharding.read_map(spark, str(tmp_path), 1))).keys() == sizes.keys()
    sharding.write_map(sharding.rebalanced(table, 5, sharding.read_map(spark, str(tmp_path), 1)), str(tmp_path), 2)
    grown = found(sharding.read_map(spark, str(tmp_path), 2))
    share = sum(sizes.values()) / 5
    assert all(abs(load - share) <= 150 for load in _loads(sizes, grown).values())
    moved = [slot for slot in sizes if first[slot] != grown[slot]]
    assert sum(sizes[slot] for slot in moved) <= 1.1 * share
    shrunk = found(sharding.rebalanced(table, 3, sharding.read_map(spark, str(tmp_path), 2)))
    assert set(shrunk.values()) == {0, 1, 2} and all(shrunk[slot] == grown[slot] for slot in sizes if grown[slot] < 3)


def test_shards_of_odd_and_missing_rows(spark):
    records = spark.createDataFrame([(None, 5), (None, 5), (7, 0), (7, 3)], "id long, size long").withColumn("virtual_slot", sharding.virtual_slot(F.col("id"), 16))
    slot_map = sharding.rebalanced(sharding.slot_sizes(records, 16), 2)
    rows = sharding.sharded(records, slot_map, "id").collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == 4 and all(sorted(found) == list(range(len(found))) for found in slots.values())
    empty = records.where("false")
    assert sharding.sharded(empty, sharding.rebalanced(sharding.slot_sizes(empty, 16), 2), "id").count() == 0


# -- hash tree


def climb(row):
    """Levels of a tree, from its leaves to its root."""
    levels = [row]
    while len(levels[-1]) > 1:
        row = levels[-1]
        levels.append([sha(*row[i : i + 16]) for i in range(0, len(row), 16)])
    return levels


def up(levels, place, digest):
    """Siblings of a leaf up to the root, and the root with another leaf."""
    beside = ""
    for row in levels[:-1]:
        start = place // 16 * 16
        run = row[start : start + 16]
        beside += "".join(run[: place - start] + run[place - start + 1 :])
        run[place - start] = digest
        digest, place = sha(*run), place // 16
    return beside, digest


def brute_force_tree(rows):
    """Per row (group, order, leaf, replacement): what ``hash_tree`` returns."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1], r[2])):
        groups[row[0]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([r[2] for r in groups[g]]) for g in names}
    top = climb([trees[g][-1][0] for g in names])
    out = []
    for n, g in enumerate(names):
        for place, (_, order, leaf, replacement) in enumerate(groups[g]):
            low, subroot = up(trees[g], place, replacement or leaf)
            high, root = up(top, n, subroot)
            out.append((order, leaf, trees[g][-1][0], top[-1][0], sha(low, high), root, root == top[-1][0]))
    return out


def test_manifest_equals_hashing_level_by_level(spark, small_dir):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    rows = []
    for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        leaf = lambda text: sha(value(r.doc_id), value(r.source), value(r.lang), value(r.n_chars), value(text))
        lower = r.text and "".join(c.lower() if "A" <= c <= "Z" else c for c in r.text)
        rows.append((r.source, r.doc_id, leaf(r.text), leaf(lower) if crc(r.doc_id) % 5 == 0 else None))
    found = [tuple(r) for r in queries.dataset_manifest(spark, small_dir).collect()]
    assert sorted(found) == sorted(brute_force_tree(rows))


def test_trees_of_every_shape(spark):
    # One, a full run, one more, several blocks of a task, missing names and ids, repeated rows.
    rows = [(group, i, sha(group or "", str(i)), sha("x") if i % 7 == 0 else None)
            for group, n in (("a", 1), ("b", 16), ("é", 17), (None, 5000), ("", 4097), ("Z", 256)) for i in range(n)]
    rows += [("a", None, sha("none"), None), ("b", 3, sha("again"), None), ("b", 3, sha("again"), sha("y"))]
    rows += [(f"group {i}", 1, sha(str(i)), None) for i in range(300)]
    table = spark.createDataFrame(rows, "kind string, id long, leaf string, replacement string")
    found = [tuple(r) for r in manifest.hash_tree(table, "kind", "id").collect()]
    expected = brute_force_tree(rows)
    # Equal leaves may change places, so theirs are only counted.
    plain = lambda rs: sorted(tuple(str(v) for v in r) for r in rs if r[1] != sha("again"))
    assert plain(found) == plain(expected)
    assert {r[3] for r in found} == {r[3] for r in expected} and len(found) == len(rows)
    assert manifest.hash_tree(table.where("false"), "kind", "id").count() == 0


# -- conversation trie


def brute_force_trie(rows, head_of, head_turns):
    chats = defaultdict(list)
    for conv, turn, role, text in rows:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: [t[2:] for t in sorted(turns)] for c, turns in chats.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in chats.items():
        h = head_turns(c)
        whole = tuple(chats.get(head_of(c), [])[:h] + own[h:])
        ends[whole].append(c)
        for d in range(len(whole) + 1):
            members[whole[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, who in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(who) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (min(who), len(node), min(members[node[:-1]]) if node else -1, len(who), children.get(node, 0), leaves[node], saved[node],
         sha(",".join(map(str, sorted(ends.get(node, []))))))
        for node, who in members.items()
    )


def trie_rows(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def test_prefixes_of_stored_conversations(spark, small_dir, data_root):
    for folder in (small_dir, f"{data_root}/odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
        expected = brute_force_trie(rows, lambda c: c - c % 5, lambda c: crc(c) % 9)
        assert trie_rows(queries.conversation_prefixes(spark, folder)) == expected


def test_prefixes_of_made_up_conversations(spark, monkeypatch):
    # Turns made up for the test: few words, so that many prefixes are shared.
    dice = random.Random(3)
    rows = [(c, t, dice.choice(["user", "bot", None]), dice.choice(["a", "é", None])) for c in range(200) for t in range(dice.randint(1, 6))]
    rows += [(500 + c, t, "user", "same") for c in range(60) for t in range(30)]
    rows += [(7, None, "user", "a"), (7, None, "user", "a")]
    monkeypatch.setattr(trie, "PIECE", 7)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = brute_force_trie(rows, lambda c: c + 3, lambda c: c % 4)
    assert trie_rows(trie.prefix_trie(table, F.col("conv_id") + 3, F.col("conv_id") % 4)) == expected
    assert trie.prefix_trie(table.where("false"), F.col("conv_id"), F.lit(0)).count() == 0
