"""Check item pairs, itemsets and connected components against brute force and on very large tickets."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    get_executed_plan,
    create_df,
    get_input_row_counts,
    collect_sorted_rows,
    session_settings,
    shared_folder_at,
)
from tillroll.columns import ITEM, QUANTITY, TICKET
from tillroll.operators import overlaps, pairs
from tillroll.operators.components import find_component_roots
from tillroll.operators.itemsets import mine_frequent_itemsets
from tillroll.plans.tickets import frequent_item_sets, item_families, top_item_pairs
from tillroll.sources.workspace import materialize


def random_tickets(seed, items=40):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 5) for _ in range(60)] + [12, 12, 20, 30, items]
    return [sorted(rng.sample(range(-3, items), length)) for length in lengths]


def create_ticket_items_df(spark, tickets):
    rows = [
        (ticket_id, item) for ticket_id, items in enumerate(tickets) for item in items
    ]
    return create_df(spark, {TICKET: "bigint", ITEM: "bigint"}, rows)


def write_tickets(data_dir, tickets):
    ticket_ids, items = zip(
        *(
            (ticket_id, item)
            for ticket_id, basket in enumerate(tickets)
            for item in basket
        )
    )
    columns = {
        TICKET: ticket_ids,
        ITEM: items,
        QUANTITY: pa.array([1] * len(items), pa.int32()),
    }
    pq.write_table(pa.table(columns), data_dir / "store_sales.parquet")
    return str(data_dir)


def count_itemsets(tickets, size):
    return Counter(
        itemset
        for items in tickets
        for itemset in combinations(sorted(set(items)), size)
    )


@pytest.mark.parametrize("most_sat_out", [1, 100])
def test_pairs_are_exact_when_items_are_pruned_from_large_tickets(
    spark, monkeypatch, most_sat_out
):
    monkeypatch.setattr(pairs, "MOST_SAT_OUT", most_sat_out)
    tickets = random_tickets(most_sat_out)
    ticket_items_df = create_ticket_items_df(spark, tickets)
    item_support = count_itemsets(tickets, 1)
    items_df = pairs.count_item_support(ticket_items_df).withColumn(
        pairs.REQUIRED_SUPPORT, F.pmod(ITEM, F.lit(5)) + 1
    )
    assert collect_sorted_rows(
        pairs.mine_frequent_pairs(ticket_items_df, items_df, block_size=4)
    ) == sorted(
        (a, b, pair_support, item_support[(a,)], item_support[(b,)])
        for (a, b), pair_support in count_itemsets(tickets, 2).items()
        if pair_support > max(a % 5, b % 5)
    )


@pytest.mark.parametrize(
    "tickets",
    [
        pytest.param(
            [[1]] * 9 + [[2]] * 9 + [[3]] * 9 + [[7, 8, 9, 10]] * 2, id="lone leaders"
        ),
        pytest.param(
            [[50, 51], [50, 51], [0, 90], range(3, 80), [1, 2, 70]], id="mostly single"
        ),
        pytest.param([[1, 2], [3], [4], [5]], id="fewer than k"),
        pytest.param(
            [[1, 2, 3] * 9, *[[7, 8, 9]] * 3, [3, 7], [3, 7]], id="repeated scans"
        ),
    ],
)
def test_top_pairs_are_exact_when_not_among_most_frequent_items(spark, tickets):
    expected_pairs = sorted(
        count_itemsets(tickets, 2).items(), key=lambda entry: (-entry[1], entry[0])
    )[:6]
    result_df = overlaps.top_pairs(
        create_ticket_items_df(spark, tickets), k=6, leaders=3
    )
    assert collect_sorted_rows(result_df.drop("tickets_a", "tickets_b")) == [
        (rank, *pair, support)
        for rank, (pair, support) in enumerate(expected_pairs, start=1)
    ]


def test_itemsets_are_exact_and_respect_max_size(spark):
    tickets = random_tickets(3, items=30) + [range(7)] * 3
    assert collect_sorted_rows(
        mine_frequent_itemsets(create_ticket_items_df(spark, tickets), 4, max_size=4)
    ) == sorted(
        (list(itemset), support)
        for size in (2, 3, 4)
        for itemset, support in count_itemsets(tickets, size).items()
        if support >= 4
    )


@pytest.mark.parametrize("edges_at_once", [1, 30, 1000])
def test_connected_components_of_chain_star_and_cycle(
    spark, monkeypatch, edges_at_once
):
    monkeypatch.setattr("tillroll.operators.components.BATCHES_AT_ONCE", 1)
    chain = random.Random(5).sample(range(100, 164), 64)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7), (-4, -5)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_at_once}
    ):
        roots_df = find_component_roots(
            create_df(spark, {"a": "bigint", "b": "bigint"}, edges)
        )
    components = [range(100, 164), [*range(500, 600), 999], [1, 2, 3], [-5, -4]]
    assert collect_sorted_rows(roots_df) == sorted(
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    )


@pytest.mark.parametrize("salted", [False, True])
def test_connected_components_never_broadcast_graph(
    spark, monkeypatch, request, salted
):
    hot_keys = request.getfixturevalue("salted_keys") if salted else []
    plans = []

    def record_plan_and_materialize(df, label):
        plans.append(get_executed_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(
        "tillroll.operators.components.materialize", record_plan_and_materialize
    )
    monkeypatch.setattr("tillroll.operators.components.BATCHES_AT_ONCE", 1)
    edges = [(0, 1), (1, 2), (2, 3), *((3, leaf) for leaf in range(4, 10))]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        roots_df = find_component_roots(
            create_df(spark, {"a": "bigint", "b": "bigint"}, edges)
        )
    assert collect_sorted_rows(roots_df) == [(node, 0) for node in range(1, 10)]
    assert any(hot_keys) == salted
    assert sum("Join" in plan for plan in plans) >= 4
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_item_family_members_are_not_broadcast(spark, tmp_path):
    chain = [[item, item + 1] for item in range(50)] * 3
    families_df = item_families(spark, write_tickets(tmp_path, chain))
    assert get_input_row_counts("BroadcastExchange", families_df) == [1]
    assert collect_sorted_rows(families_df) == [(item, 0, 51) for item in range(51)]


@pytest.fixture(scope="module")
def giant_dir(tmp_path_factory):
    tickets = [range(100_000), *[[10, 20, 30]] * 4, *[[30, 40]] * 2]
    return write_tickets(tmp_path_factory.mktemp("giant"), tickets)


class TestTicketWithAllItems:
    """The ticket has five billion item pairs, too many to enumerate during a test."""

    def test_pairs(self, spark, giant_dir):
        result_df = top_item_pairs(spark, giant_dir, k=6).select(
            "place", *pairs.PAIR_COLUMNS, "tickets"
        )
        expected = [
            (10, 20, 5),
            (10, 30, 5),
            (20, 30, 5),
            (30, 40, 3),
            (0, 1, 1),
            (0, 2, 1),
        ]
        assert [row[1:] for row in collect_sorted_rows(result_df)] == expected

    def test_itemsets(self, spark, giant_dir):
        result_df = frequent_item_sets(spark, giant_dir).select("item_set", "tickets")
        assert dict(result_df.collect()) == dict.fromkeys(
            ["10,20", "10,30", "20,30", "10,20,30"], 5
        )

    def test_families(self, spark, giant_dir):
        families_df = item_families(spark, giant_dir)
        assert families_df.count() == 100_000
        linked_items_df = families_df.filter("family_size > 1")
        assert collect_sorted_rows(linked_items_df) == [
            (item, 10, 4) for item in (10, 20, 30, 40)
        ]


class TestOverlappingLargeTickets:
    @pytest.fixture
    def tickets(self, monkeypatch):
        monkeypatch.setattr(overlaps, "GIANT_SIZE", 10)
        rng = random.Random(8)
        large_tickets = [
            rng.sample(range(start, start + 20), 14) for start in [0, 15, 40] * 5
        ]
        single_item_tickets = [
            [item] for item in range(60) for _ in range(rng.randrange(14))
        ]
        return (
            large_tickets
            + single_item_tickets
            + [rng.sample(range(70), 3) for _ in range(40)]
        )

    def test_pairs_are_exact(self, spark, tickets):
        expected_pairs = sorted(
            count_itemsets(tickets, 2).items(), key=lambda entry: (-entry[1], entry[0])
        )[:40]
        result_df = overlaps.top_pairs(
            create_ticket_items_df(spark, tickets), k=40, leaders=3
        )
        assert [
            (row[1:3], row[3]) for row in collect_sorted_rows(result_df)
        ] == expected_pairs

    def test_families_are_exact(self, spark, tmp_path, tickets):
        item_support = count_itemsets(tickets, 1)
        families = {item: {item} for (item,) in item_support}
        for (a, b), pair_support in count_itemsets(tickets, 2).items():
            if (
                pair_support >= 3
                and 5 * pair_support
                >= item_support[(a,)] + item_support[(b,)] - pair_support
            ):
                merged = families[a] | families[b]
                families.update(dict.fromkeys(merged, merged))
        expected = sorted(
            (item, min(family), len(family)) for item, family in families.items()
        )
        assert (
            collect_sorted_rows(item_families(spark, write_tickets(tmp_path, tickets)))
            == expected
        )

    @pytest.mark.parametrize("shift", [0, 10_000])
    def test_intermediate_results_do_not_grow_quadratically(
        self, spark, tmp_path, shift
    ):
        large_tickets = [
            range(index * shift, index * shift + 100_000) for index in range(3)
        ]
        data_dir = write_tickets(tmp_path, [*large_tickets, [70_000, 80_000]])
        overlap_start = 2 * shift
        with shared_folder_at(spark, tmp_path / "shared"):
            top_pairs = collect_sorted_rows(
                top_item_pairs(spark, data_dir, k=3).drop("tickets_a", "tickets_b")
            )
            grouped_families = (
                item_families(spark, data_dir)
                .filter("family_size > 1")
                .groupBy("family")
            )
            assert collect_sorted_rows(grouped_families.count()) == [
                (overlap_start, 100_000 - overlap_start)
            ]
        assert top_pairs == [
            (1, 70_000, 80_000, 4),
            (2, overlap_start, overlap_start + 1, 3),
            (3, overlap_start, overlap_start + 2, 3),
        ]

        materialized_row_counts = Counter()
        for path in tmp_path.glob("shared/*/*/part-*"):
            materialized_row_counts[path.parent.name] += pq.read_metadata(path).num_rows
        assert max(materialized_row_counts.values()) <= 300_002
