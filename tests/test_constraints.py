"""Tests for column defaults, check and key constraints, cascades and violation reporting."""

import pytest
from pyspark.sql import functions as F

from martwright.operators import constraints
from martwright.operators.cascade import cascade_delete, cascade_rekey
from martwright.operators.constraints import ConstraintViolation
from martwright.schema import BIGINT, INT, TEXT, Field, ForeignKey, OnDelete, Table
from tests.support import rows

TEAM = Table(
    "team",
    (
        Field("team_id", BIGINT, required=True),
        Field("name", TEXT, max_length=3, default="new"),
        Field("size", INT, check="size > 0", default=1),
    ),
    key=("team_id",),
    unique=(("name",),),
)


def make_player_table(on_delete):
    fields = (Field("player_id", BIGINT, required=True), Field("team_id", BIGINT))
    foreign_key = ForeignKey("team_id", "team", on_delete)
    return Table("player", fields, key=("player_id",), foreign_keys=(foreign_key,))


@pytest.fixture
def league(spark):
    return {
        "team": spark.sql(
            "VALUES (1L, 'a', 1), (2L, 'b', 1), (3L, 'c', 1) t (team_id, name, size)"
        ),
        "player": spark.sql(
            "VALUES (1L, 1L), (2L, 2L), (3L, NULL) t (player_id, team_id)"
        ),
    }


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    source_df = spark.sql("VALUES (NULL, 5, 'ignored') t (size, team_id, other)")
    assert rows(constraints.conform_to_schema(source_df, TEAM.fields)) == [
        (5, "new", None)
    ]


def test_reports_all_violated_rules_and_null_passes_check_constraint(spark):
    teams_df = spark.sql(
        "VALUES (NULL, 'long', 0), (1, '😀😀😀', NULL) t (team_id, name, size)"
    )
    result_df = teams_df.select(
        constraints.is_valid(TEAM.fields), constraints.violated_rules(TEAM.fields)
    )
    violations = ["team_id is missing", "name is too long", "size is out of range"]
    assert rows(result_df) == [(False, violations), (True, [])]


def test_unique_key_containing_null_never_conflicts(spark):
    df = spark.sql(
        "VALUES (2, 'a', 1), (1, 'a', 1), (3, 'a', NULL), (4, 'a', NULL) t (n, x, y)"
    )
    assert rows(constraints.deduplicate_by_key(df, ["x", "y"], "n"), "n") == [
        (1,),
        (3,),
        (4,),
    ]


def test_counts_violations_for_each_constraint_type(spark):
    tables = {
        "team": spark.sql(
            "VALUES (1, 'a', 0), (1, 'a', 1), (2, 'a', 1) t (team_id, name, size)"
        ),
        "player": spark.sql(
            "VALUES (1, 9), (2, 9), (3, NULL), (4, 1) t (player_id, team_id)"
        ),
    }
    violations_df = constraints.count_violations(
        [TEAM, make_player_table(OnDelete.CASCADE)], tables.get
    )
    assert rows(violations_df.filter("breaches > 0")) == [
        ("player", "team_id is not in team", 2),
        ("team", "name is repeated", 2),
        ("team", "size is out of range", 1),
        ("team", "team_id is repeated", 1),
    ]


def delete_team(league, on_delete, team_id):
    to_delete_df = league["team"].filter(F.col("team_id") == team_id)
    return cascade_delete(
        [TEAM, make_player_table(on_delete)], league.get, {"team": to_delete_df}
    )


def test_on_delete_cascade_removes_child_rows(league):
    remaining, deleted = delete_team(league, OnDelete.CASCADE, 2)
    assert rows(remaining["player"], "player_id") == [(1,), (3,)]
    assert rows(deleted["player"]) == [(2, 2)]


def test_on_delete_set_null_clears_foreign_key(league):
    remaining, deleted = delete_team(league, OnDelete.SET_NULL, 2)
    players = rows(remaining["player"], "player_id", "team_id", "team_id_cleared")
    assert players == [(1, 1, False), (2, None, True), (3, None, False)]
    assert list(deleted) == ["team"]


def test_on_delete_restrict_blocks_only_referenced_rows(league):
    with pytest.raises(ConstraintViolation, match="in use"):
        delete_team(league, OnDelete.RESTRICT, 2)
    assert rows(delete_team(league, OnDelete.RESTRICT, 3).kept["team"], "team_id") == [
        (1,),
        (2,),
    ]


def rekey_teams(spark, league, key_pairs):
    key_map_df = spark.createDataFrame(key_pairs, "old_key long, new_key long")
    return cascade_rekey(
        [TEAM, make_player_table(OnDelete.CASCADE)], league.get, {"team": key_map_df}
    )


def test_rekey_can_swap_keys(spark, league):
    rekeyed = rekey_teams(spark, league, [(1, 2), (2, 1)])
    assert rows(rekeyed["team"], "team_id", "name") == [(1, "b"), (2, "a"), (3, "c")]
    assert rows(rekeyed["player"]) == [(1, 2), (2, 1), (3, None)]


@pytest.mark.parametrize(
    "moves", [[(1, 9), (2, 9)], [(1, 3)], [(1, 8), (1, 9)], [(1, None)]]
)
def test_rekey_rejects_ambiguous_key_map(spark, league, moves):
    with pytest.raises(ConstraintViolation, match="ambiguous"):
        rekey_teams(spark, league, moves)
