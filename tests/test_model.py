"""Tests for cube positions and the drill-down and roll-up moves between them."""

import pytest

from starcube.model import LEAF, START, Move, Position


def test_enumerates_64_positions_from_coarse_to_fine():
    positions = Position.every()
    assert len(set(positions)) == 64
    assert positions == sorted(positions, key=lambda position: position.depths)
    assert (positions[0], positions[-1]) == (START, LEAF)


@pytest.mark.parametrize(
    "levels", [("city",), ("land", "year"), ("land", "class", "week")]
)
def test_rejects_unknown_levels(levels):
    with pytest.raises(ValueError, match="unknown"):
        Position(*levels)


@pytest.mark.parametrize("move", [Move("place", "down"), Move("time", "sideways")])
def test_rejects_unknown_moves(move):
    with pytest.raises(ValueError, match="unknown move"):
        START.after(move)


@pytest.mark.parametrize("hierarchy", ["location", "product", "time"])
def test_moves_are_clamped_to_hierarchy_bounds(hierarchy):
    assert START.after(Move(hierarchy, "up")) == START
    assert LEAF.after(Move(hierarchy, "down")) == LEAF


def test_trail_applies_moves_cumulatively():
    moves = [Move("time", "down"), Move("location", "down"), Move("time", "up")]
    assert [position.levels for position in START.trail(moves)] == [
        ("land", "category", "quarter"),
        ("region", "category", "quarter"),
        ("region", "category", "year"),
    ]


def test_summary_answers_only_positions_at_same_or_coarser_grain():
    summary = Position("state", "category", "quarter")
    assert summary.path_levels == (
        "land",
        "region",
        "state",
        "category",
        "year",
        "quarter",
    )
    assert (
        sum(summary.can_answer(position) for position in Position.every()) == 3 * 1 * 2
    )
