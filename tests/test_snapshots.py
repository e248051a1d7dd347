"""Tables that grow by parts."""

from __future__ import annotations

from quaywise.sources.snapshots import commit_part, last_version, part_count, read_parts


def test_a_whole_part_keeps_what_was_added_while_it_was_made(spark, scratch_dir):
    def ids():
        return sorted(r.id for r in read_parts(spark, scratch_dir, spark.range(0).schema).collect())

    for k in range(3):
        commit_part(spark, scratch_dir, spark.range(k, k + 1))
    read, whole = last_version(spark, scratch_dir), spark.range(3)
    commit_part(spark, scratch_dir, spark.range(3, 4))
    commit_part(spark, scratch_dir, whole, whole=True, read=read)
    assert ids() == [0, 1, 2, 3] and part_count(spark, scratch_dir) == 2
    commit_part(spark, scratch_dir, spark.range(7, 9), whole=True)
    assert ids() == [7, 8]
