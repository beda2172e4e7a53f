"""Tests comparing operators with brute-force implementations on small random datasets."""

from datetime import datetime, timedelta
from itertools import groupby, product
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException

from adtally.operators.ancestry import find_roots
from adtally.operators.counting import count_distinct_ids
from adtally.operators.joins import join_as_of_day, lookup, full_outer_join_as_structs
from adtally.operators.periods import build_validity_periods
from adtally.operators.raking import rake
from adtally.sources.tables import Table
from tests.support import make_arrow_table, to_sorted_rows

START = datetime(2024, 1, 1)
VERSION_COLUMNS = {"key": "bigint", "saved": "timestamp_ntz", "value": "string"}


def make_dataframe(spark, rows, **columns):
    table = Table("rows", columns)
    records = (dict(zip(columns, row)) for row in rows)
    return spark.createDataFrame(make_arrow_table(table, records), table.ddl)


def generate_versions(seed):
    """Generate up to four versions per key per day, often repeating values so runs span days."""
    rng = Random(seed)
    versions = []
    for key in range(30):
        value = None
        repeat_probability = rng.choice([0, 0.5, 0.9])
        for step in sorted(rng.sample(range(40), rng.randint(1, 40))):
            value = (
                value
                if rng.random() < repeat_probability
                else rng.choice(["a", "b", None])
            )
            versions.append((key, START + timedelta(hours=6 * step), value))
    return versions


@pytest.mark.parametrize("slices", [1, 7, 512])
def test_validity_periods_match_single_pass_reference(spark, slices):
    versions = generate_versions(seed=1)
    expected = []
    for key, key_versions in groupby(versions, lambda version: version[0]):
        runs = [
            list(run) for _, run in groupby(key_versions, lambda version: version[2])
        ]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for period_no, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append((key, period_no, run[0][2], run[0][1], end_time, len(run)))
    versions_df = make_dataframe(spark, versions + versions[::7], **VERSION_COLUMNS)
    assert (
        to_sorted_rows(build_validity_periods(versions_df, "key", "saved", slices))
        == expected
    )


def test_as_of_join_selects_latest_version_at_end_of_day(spark):
    versions = generate_versions(seed=2)
    days = [START.date() + timedelta(days=offset) for offset in range(-1, 12)]
    key_day_pairs = list(product(range(31), days))
    expected = []
    for key, day in key_day_pairs:
        history = [
            value
            for version_key, saved_at, value in versions
            if version_key == key and saved_at.date() <= day
        ]
        expected.append((key, day, bool(history), history[-1] if history else None))
    left_df = make_dataframe(spark, key_day_pairs, key="bigint", day="date")
    versions_df = make_dataframe(spark, versions, **VERSION_COLUMNS)
    joined_df = join_as_of_day(
        left_df, versions_df, "key", "day", "saved", into="version"
    )
    actual_df = joined_df.selectExpr(
        "key", "day", "version IS NOT NULL", "version.value"
    )
    assert to_sorted_rows(actual_df) == expected


def test_distinct_count_is_exact_for_dense_sparse_and_negative_ids(spark):
    rng = Random(5)
    ids_by_kind = {
        "dense": [rng.randint(-300, 300) for _ in range(900)],
        "extreme": [-(2**63), -65, -64, -1, -1, 0, 31, 32, 63, 64, 2**63 - 1, None],
        "null": [None, None],
        "scattered": [rng.getrandbits(63) for _ in range(50)] * 2,
    }
    rows = [(kind, id_value) for kind, ids in ids_by_kind.items() for id_value in ids]
    df = make_dataframe(spark, rows, kind="string", id="bigint")
    counts_df = count_distinct_ids(df, ["kind"], "id", "n")
    assert to_sorted_rows(counts_df) == [
        (kind, len(set(ids) - {None})) for kind, ids in ids_by_kind.items()
    ]


def test_lookup_is_null_safe_and_distinguishes_null_from_zero(spark):
    left_df = make_dataframe(spark, [(0,), (None,), (1,)], key="bigint")
    lookup_df = make_dataframe(
        spark, [(0, "zero"), (None, "null")], key="bigint", name="string"
    )
    assert to_sorted_rows(lookup(left_df, lookup_df, ["key"])) == [
        (None, "null"),
        (0, "zero"),
        (1, None),
    ]


def test_full_outer_join_distinguishes_missing_rows_from_null_values(spark):
    dfs_by_name = {
        name: make_dataframe(spark, [(key, None)], key="int", n="int")
        for key, name in enumerate("ab")
    }
    joined_df = full_outer_join_as_structs(dfs_by_name, ["key"]).selectExpr(
        "key", "a IS NULL", "b IS NULL"
    )
    assert to_sorted_rows(joined_df) == [(0, False, True), (1, True, False)]


@pytest.mark.parametrize(
    "parents",
    [
        {node: node - 1 for node in range(70)}
        | {100: 101, 101: 102, 102: 100, 103: 102, 104: 104},
        {node: Random(node).choice([None, -5, *range(60)]) for node in range(60)},
        {1: 2, 2: 1},
        {1: None, 2: None},
    ],
    ids=["a long chain beside loops", "random", "only a loop", "only roots"],
)
def test_find_roots_matches_iterative_traversal(spark, parents):
    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    edges_df = make_dataframe(spark, parents.items(), id="bigint", parent="bigint")
    expected = [(node, *find_root_and_depth(node)) for node in sorted(parents)]
    assert to_sorted_rows(find_roots(edges_df, "id", "parent")) == expected


def test_raking_matches_both_marginals_and_preserves_odds_ratios(spark):
    rng = np.random.default_rng(3)
    tables, cells = [], []
    for group, shape in enumerate([(1, 1), (1, 3), (2, 2), (7, 3), (4, 5)]):
        seed = 10 ** rng.uniform(0, 6, shape)
        row_targets, col_targets = (rng.dirichlet(np.ones(size)) for size in shape)
        tables.append((seed, row_targets, col_targets))
        for i, j in np.ndindex(shape):
            cells.append(
                (group, i or None, j, seed[i, j], row_targets[i], col_targets[j])
            )
    columns = dict.fromkeys(("group", "i", "j"), "bigint")
    columns |= dict.fromkeys(("w", "a", "b"), "double")
    raked_rows = to_sorted_rows(
        rake(
            make_dataframe(spark, cells, **columns), "group", "w", {"i": "a", "j": "b"}
        )
    )
    for group, (seed, row_targets, col_targets) in enumerate(tables):
        fitted = np.reshape(
            [row[3] for row in raked_rows if row[0] == group], seed.shape
        )
        assert fitted.sum(axis=1) == pytest.approx(row_targets, rel=1e-10)
        assert fitted.sum(axis=0) == pytest.approx(col_targets, rel=1e-10)
        scale = fitted / seed
        assert scale == pytest.approx(
            np.outer(scale[:, 0], scale[0]) / scale[0, 0], rel=1e-9
        )


def rake_tables(spark, tables):
    cells = [
        (group, i, j, seed[i, j], row_targets[i], col_targets[j])
        for group, (seed, row_targets, col_targets) in enumerate(tables)
        for i, j in np.ndindex(seed.shape)
    ]
    columns = dict.fromkeys("gij", "bigint") | dict.fromkeys("wab", "double")
    raked_rows = to_sorted_rows(
        rake(make_dataframe(spark, cells, **columns), "g", "w", {"i": "a", "j": "b"})
    )
    return np.reshape(
        [row[3] for row in raked_rows], (len(tables), *tables[0][0].shape)
    )


def test_raking_converges_on_nearly_decomposable_matrix(spark):
    (fitted,) = rake_tables(
        spark, [(np.array([[1e15, 1e15], [1, 1e15]]), [0.5] * 2, [0.5] * 2)]
    )
    off_diag = 0.5 / (1 + 1e15**0.5)
    assert fitted == pytest.approx(
        np.array([[0.5 - off_diag, off_diag], [off_diag, 0.5 - off_diag]]), abs=1e-11
    )


def test_raking_converges_with_extreme_weights_and_marginals(spark):
    rng = np.random.default_rng(5)
    seed_matrices = 10 ** rng.choice([0.0, 1.0, 9.0, 18.0], (500, 5, 3))
    row_targets, col_targets = (
        10 ** rng.choice([0.0, 6.0, 15.0], (500, size)) for size in (5, 3)
    )
    row_targets, col_targets = (
        targets / targets.sum(axis=1, keepdims=True)
        for targets in (row_targets, col_targets)
    )
    fitted = rake_tables(spark, list(zip(seed_matrices, row_targets, col_targets)))
    assert fitted.sum(axis=2) == pytest.approx(row_targets, rel=1e-10, abs=0)
    assert fitted.sum(axis=1) == pytest.approx(col_targets, rel=1e-10, abs=0)


def test_raking_rejects_inconsistent_marginals(spark):
    with pytest.raises(PythonException, match="no scaling"):
        rake_tables(spark, [(np.ones((2, 2)), [0.5, 0.5], [0.5, 0.6])])
