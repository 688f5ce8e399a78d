"""Folding stored daily profile cells into month cells."""

from __future__ import annotations

from tagloom.plans import load_sql, profiles
from tagloom.plans.stores import profile_store
from conftest import assert_same_rows, duck_for, duck_rows, spark_rows


def test_compaction_matches_sql(spark, sf_dir, duck):
    got = spark_rows(profiles.profile_compaction(spark, sf_dir))
    assert any(r[2] == "month2026-02" for r in got)
    assert_same_rows(got, duck_rows(duck, load_sql("profile_compaction")))


def test_compaction_matches_sql_on_odd_rows(spark, odd_dir):
    got = spark_rows(profiles.profile_compaction(spark, odd_dir))
    assert_same_rows(got, duck_rows(duck_for(odd_dir), load_sql("profile_compaction")))


def test_compaction_in_steps_equals_one_step_and_reruns_change_nothing(spark, sf_dir):
    stepped = profile_store(spark, sf_dir, "compaction-steps")
    profiles.compact_day_cells(stepped, "2026-02-08")
    profiles.compact_day_cells(stepped, "2026-02-15")
    after_steps = spark_rows(stepped.read())
    profiles.compact_day_cells(stepped, "2026-02-15")
    assert_same_rows(spark_rows(stepped.read()), after_steps)
    once = profile_store(spark, sf_dir, "compaction-once")
    profiles.compact_day_cells(once, "2026-02-15")
    assert_same_rows(after_steps, spark_rows(once.read()))


def test_compaction_before_any_day_changes_nothing(spark, sf_dir):
    store = profile_store(spark, sf_dir, "compaction-none")
    before = spark_rows(store.read())
    profiles.compact_day_cells(store, "2000-01-01")
    assert_same_rows(spark_rows(store.read()), before)
