"""A store by key range: its files' laws, its answers, and which files a few lookups open."""

import os

from inventory_builder import inventory, rows
from stowage.operators.lookups import lookup
from stowage.sources.lookup_store import answer_from_store, build_store, locate


def test_few_lookups_open_few_files(spark, scratch):
    ids = [7 * i * i + 1 for i in range(100)]
    inv = inventory(spark, photo=[(p, f"photo {p}", 4) for p in reversed(ids)], disk=[(9, "Norvale", 1, 5, 2)])
    ranges = build_store(inv, scratch, max_rows=8)
    files = [r for r in rows(ranges, "table_name", "min_id", "max_id", "n_rows") if r[0] == "photo"]
    assert files == [("photo", part[0], part[-1], len(part)) for part in (ids[i:i + 8] for i in range(0, 100, 8))]
    assert all(len([n for n in os.listdir(os.path.join(scratch, "photo", f"part={p}")) if n.endswith(".parquet")]) == 1
               for p in range(13))

    asked = [(1, ids[0]), (2, ids[17]), (3, ids[17]), (4, ids[17] + 1), (5, -4), (6, None), (7, ids[-1] + 1), (8, ids[7] + 1)]
    lookups = spark.createDataFrame([(i, "photo", k) for i, k in asked] + [(9, "disk", 9), (10, "ram", 9)],
                                    "lookup_id long, entity string, key_id long")
    located = locate(lookups, ranges)
    assert {r.lookup_id: r.part for r in located.collect()} == {
        1: 0, 2: 2, 3: 2, 4: 2, 5: None, 6: None, 7: None, 8: None, 9: 0, 10: None}
    for entity in ("photo", "disk", "ram"):
        found = answer_from_store(spark, scratch, located, entity)
        assert sorted(map(str, found.collect())) == sorted(map(str, lookup(lookups, inv.table(entity), entity).collect()))
    opened = answer_from_store(spark, scratch, located, "photo").inputFiles()
    assert {os.path.basename(os.path.dirname(f)) for f in opened if "/photo/" in f} == {"part=0", "part=2"}
