"""Tests for connected components and the median price query that uses them to exclude self-dealing."""

import random
from datetime import date

from tests.by_hand import reference_connected_components
from tests.support import at, to_sorted_rows, force_large_group_path, write_tables
from tokentide.operators import components
from tokentide.operators.components import connected_components
from tokentide.queries import prices
from tokentide.session import create_small_dataframe


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_small_star = components._small_star
    monkeypatch.setattr(
        components,
        "_small_star",
        lambda edges: calls.append(edges) or original_small_star(edges),
    )
    chain_df = spark.range(200).selectExpr("id + 1", "id").toDF("one", "other")
    assert to_sorted_rows(connected_components(chain_df)) == [
        (node, 0) for node in range(201)
    ]
    assert len(calls) <= 8


def test_handles_hubs_duplicate_edges_self_loops_and_nulls(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(-40, 0), rng.randrange(40)) for _ in range(45)] + [
        (99, node) for node in range(90, 98)
    ] * 2
    with force_large_group_path(spark):
        components_df = connected_components(
            create_small_dataframe(
                spark, [*edges, (500, 500), (501, None), (None, None)], "a int, b int"
            )
        )
    assert dict(to_sorted_rows(components_df)) == reference_connected_components(edges)


def test_self_dealing_medians_exclude_trades_within_address_group(
    spark, tmp_path, output
):
    buyers_by_token = {
        ("A", "1"): ["ann", "bo", "ann"],
        ("B", "1"): ["cy", "bo", "cy"],
        ("C", "1"): ["ann", "cy", "dee", "dee", None, "ann"],
        ("C", "2"): ["dee", "cy"],
        ("C", None): ["ann", "ann"],
    }
    ts = at("2024-06-01")
    trades = [
        (f"{contract}{token}{i}", contract, token, ts, float(i), buyer, ts)
        for (contract, token), buyers in buyers_by_token.items()
        for i, buyer in enumerate(buyers, 1)
    ]
    medians_df = prices.self_dealing_medians(
        spark, write_tables(tmp_path, token_trades=trades * 2), output=output
    )
    day = date(2024, 6, 1)
    assert to_sorted_rows(medians_df) == [
        ("A", day, 3, 2, 2.0, 1.0),
        ("B", day, 3, 2, 2.0, 1.0),
        ("C", day, 10, 2, 2.0, 2.0),
    ]
    groups_df = spark.read.parquet(f"{output}/address_groups").drop("version")
    assert to_sorted_rows(groups_df) == [("ann", "ann"), ("bo", "ann"), ("cy", "ann")]
    internal_trades_df = spark.read.parquet(f"{output}/internal_trades").filter(
        "contract_id = 'C'"
    )
    assert to_sorted_rows(internal_trades_df.select("tx_id", "seller", "buyer")) == [
        ("C12", "ann", "cy"),
        ("C14", "dee", "dee"),
    ]
