import random
from collections import Counter
from hashlib import sha256

from touchline.llm.prefix_tree import prefix_tree


def brute_force(conversations):
    """The expected rows, from a dictionary of every beginning."""
    members, children, leaves, saved = {}, Counter(), Counter(), Counter()
    for id in sorted(conversations):
        for depth in range(len(conversations[id]) + 1):
            members.setdefault(tuple(conversations[id][:depth]), []).append(id)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
    rows = []
    for path, own in members.items():
        ends = ",".join(str(id) for id in own if len(conversations[id]) == len(path))
        parent = members[path[:-1]][0] if path else None
        counts = (len(own), children[path], leaves[path], saved[path])
        rows.append((own[0], len(path), parent, *counts, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda row: row[:2])


def table(spark, conversations):
    rows = [(id, n, *turn, 1) for id, turns in conversations.items() for n, turn in enumerate(turns)]
    rows += [(id, None, None, None, 1) for id, turns in conversations.items() if not turns]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_convs int")


def test_equals_a_brute_force_tree(spark):
    pick = random.Random(8)
    # Made-up turns; "ab" + "c" and "a" + "bc" must stay apart.
    turns = [("user", "hé"), ("user", ""), ("", "user"), ("ab", "c"), ("a", "bc"), ("bot", "x" * 50)]
    conversations = {id: pick.choices(turns, k=pick.randint(0, 5)) for id in pick.sample(range(2000), 300)}
    conversations |= {id: turns[:3] for id in range(3000, 3200)}  # many copies
    conversations[5000] = turns * 20  # longer than a shard
    expected = brute_force(conversations)
    rows = table(spark, conversations).repartition(6)
    for shard_rows in (40, 20_000):
        found = sorted(map(tuple, prefix_tree(rows, shard_rows=shard_rows).collect()), key=lambda row: row[:2])
        assert found == expected


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, None, "a"), (1, 0, None, "a"), (2, 0, "", "a"), (None, 0, "x", "lost"), (3, None, None, None)]
    found = prefix_tree(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=lambda row: row[:2]) == brute_force(
        {1: [("", "a"), ("", "a")], 2: [("", "a")], 3: []}
    )
    assert prefix_tree(spark.createDataFrame([], schema)).count() == 0
