import re
from itertools import combinations

import pytest

from starmart.matching.branches import build_master_records
from starmart.matching.dealers import identity_groups
from starmart.matching.queries import (
    branch_master_matching,
    dealer_name_near_duplicates,
)
from starmart.sources.dataset import STORED_SCHEMAS
from tests.brute_force import edit_distance
from tests.support import (
    get_data_dir,
    day,
    create_df,
    collect_records,
    collect_sorted_rows,
    run_sql,
    make_sale,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return get_data_dir("sf0.01") if request.param == "sample" else awkward_folder


def test_near_duplicates_match_brute_force(spark, folder):
    sql = "SELECT dim_dealer_key, dealer_id, dealer_name FROM stored_dim_dealer ORDER BY 1"
    stored_rows = (row.values() for row in run_sql(sql, folder).to_pylist())
    normalized_rows = [
        (key, id_, re.sub(" +", " ", (name or "").lower()).strip(" "))
        for key, id_, name in stored_rows
    ]
    expected = [
        (key_a, key_b, distance, id_a is not None and id_a == id_b)
        for (key_a, id_a, a), (key_b, id_b, b) in combinations(normalized_rows, 2)
        if a
        and b
        and len(set(a) ^ set(b)) <= 4
        and (distance := edit_distance(a, b)) <= 2
    ]
    assert (
        expected
        and collect_sorted_rows(dealer_name_near_duplicates(spark, folder)) == expected
    )


def test_identity_groups_link_across_renames_and_ignore_blank_names(spark):
    names = [(4, "Ash"), (3, " ASH"), (3, "Élm  Co"), (9, "élm co")]
    names += [(9, " "), (5, ""), (5, None), (6, None)]
    groups_df = identity_groups(
        create_df(spark, names, "dealer_id bigint, dealer_name string")
    )
    assert collect_sorted_rows(groups_df) == [
        (3, 3, 3),
        (4, 3, 3),
        (5, 5, 1),
        (6, 6, 1),
        (9, 3, 3),
    ]


def test_branches_are_merged_only_with_sufficient_evidence(spark):
    early = ("2021-01-01", "2022-06-30")
    late = ("2022-07-15", "2024-01-01")
    # Synthetic branches: (branch ID, name, dealer ID, sales period, expected master branch ID).
    branches = [
        (1, "Alder Park", 1, early, 1),
        (2, "ALDER  park", 1, early, 1),
        (3, "Birch Harbour", 2, early, 3),
        (4, "Birch Harbour", 3, late, 3),
        (5, "Cedar Outlet", 4, early, 5),
        (6, "Cedar Outlet", 5, early, 6),
        (7, "Damson North", 6, early, 7),
        (8, "Damsen North", 6, late, 7),
        (9, "Elder South", 7, early, 9),
        (10, "Eider South", 7, early, 10),
        (11, "Main Showroom", 8, early, 11),
        (12, "Main Showroom", 8, late, 11),
        (17, "Main Showroom", 8, ("2021-06-01", late[1]), 11),
        *((id_, "Main Showroom", id_, early, id_) for id_ in range(20, 30)),
        *((id_, "Main Showroom", id_, late, id_) for id_ in range(30, 33)),
        (13, "Gorse Hill", 10, late, 13),
        (14, "Gorse Hill", 11, ("2023-12-24", "2024-01-02"), 14),
        (15, "Hazel Yard", 12, ("2021-01-01", "2021-06-01"), 15),
        (15, "Hazel Yard", 12, ("2021-07-01", "2021-12-01"), 15),
        (15, "Ivy Corner", 12, ("2022-01-01", early[1]), 15),
        (16, "Ivy Corner", 13, late, 15),
        (40, None, 1, early, 40),
        (41, "", 1, late, 41),
    ]
    sales = [
        make_sale(branch_id=id_, branch_name=name, dealer_id=dealer, date_id=sale_date)
        for id_, name, dealer, period, _ in branches
        for sale_date in (*period, "1970-01-01")
    ]
    branches_without_sales = [(50, "Fir Lane", 1), (None, "Fir Lane", 2)]
    dim_branch_df = create_df(
        spark, branches_without_sales, STORED_SCHEMAS["stored_dim_branch"]
    )
    records = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            build_master_records(create_df(spark, sales), dim_branch_df)
        )
    }
    expected = {**{id_: master_id for id_, *_, master_id in branches}, 50: 50}
    assert {id_: record[0] for id_, record in records.items()} == expected
    damson_record = (7, "Damsen North", 2, 6, day(early[0]), day(late[1]))
    assert (
        records[7]
        == records[8]
        == (*damson_record, "close_name,shared_dealer,handover")
    )
    assert records[50] == (50, "Fir Lane", 1, 0, None, None, None)


@pytest.mark.parametrize("unrelated", [7, 100, 10_000])
def test_matches_are_unaffected_by_unrelated_branches_with_same_name(spark, unrelated):
    start, end = "2021-01-01", "2024-01-01"
    prior_year_handover_periods = [(start, "2021-06-01"), ("2021-07-01", end)]
    # Synthetic branches: (branch ID, dealer ID, sales period, expected master branch ID).
    branches = [
        (1, 1, (start, end), 1),
        (2, 1, (start, end), 1),
        (3, 2, (start, "2022-06-01"), 3),
        (4, 3, (start, "2022-06-10"), 3),
        (5, 4, ("2022-07-01", end), 3),
        (6, 5, ("2022-07-10", end), 3),
        (7, 6, (start, "2023-03-01"), 7),
        (8, 7, ("2023-03-20", end), 7),
        *((id_, id_, (start, end), id_) for id_ in range(10, 10 + unrelated)),
        *(
            (id_, id_, prior_year_handover_periods[id_ % 2], id_)
            for id_ in range(20_000, 20_000 + unrelated)
        ),
    ]
    assert_sites_for_same_name_branches(spark, branches)


def test_handover_ambiguity_counts_exactly_the_eligible_candidates(
    spark, like_a_cluster
):
    start, end = "2020-01-01", "2025-01-01"
    # Synthetic branches: (branch ID, dealer ID, sales period, expected master branch ID).
    branches = [
        # Ten branches close on the same day, so the two that open have no clear predecessor.
        *((id_, id_, (start, "2021-06-01"), id_) for id_ in range(10)),
        *((id_, id_, ("2021-07-01", end), id_) for id_ in (10, 11)),
        # Five branches open on the same day as the successor but close too early to be candidates.
        (20, 20, (start, "2023-06-01"), 20),
        (21, 21, ("2023-05-18", "2023-07-01"), 20),
        *((id_, id_, ("2023-05-18", "2023-06-30"), id_) for id_ in range(22, 27)),
    ]
    assert_sites_for_same_name_branches(spark, branches)


def assert_sites_for_same_name_branches(spark, branches):
    sales = [
        make_sale(
            branch_id=id_,
            branch_name="Main Showroom",
            dealer_id=dealer,
            date_id=sale_date,
        )
        for id_, dealer, period, _ in branches
        for sale_date in period
    ]
    dim_branch_df = create_df(spark, [], STORED_SCHEMAS["stored_dim_branch"])
    actual = collect_sorted_rows(
        build_master_records(create_df(spark, sales), dim_branch_df),
        "branch_id",
        "master_branch_id",
    )
    assert actual == [(id_, master_id) for id_, *_, master_id in branches]


def test_matching_uses_stored_and_recent_names(spark):
    names = [(1, "Alder Park")] * 30 + [
        (1, "Birch Quay"),
        (2, "Birch Quay"),
        (3, "Cedar Yard"),
    ]
    sales_df = create_df(
        spark, [make_sale(branch_id=id_, branch_name=name) for id_, name in names]
    )
    dim_branch_df = create_df(
        spark, [(1, "Cedar Yard", 1)], STORED_SCHEMAS["stored_dim_branch"]
    )
    assert (
        collect_sorted_rows(
            build_master_records(sales_df, dim_branch_df), "master_branch_id"
        )
        == [(1,)] * 3
    )


def test_every_branch_and_sale_belongs_to_one_site(spark, folder):
    sql = """
        SELECT branch_id, count(sale_id) AS sales
        FROM (FROM bronze_sales UNION ALL BY NAME FROM bronze_increment
              UNION ALL BY NAME FROM stored_dim_branch)
        WHERE branch_id IS NOT NULL GROUP BY ALL"""
    sale_counts = {
        row["branch_id"]: row["sales"] for row in run_sql(sql, folder).to_pylist()
    }
    records = collect_records(branch_master_matching(spark, folder))
    assert sorted(record["branch_id"] for record in records) == sorted(sale_counts)
    sites = [
        record
        for record in records
        if record["branch_id"] == record["master_branch_id"]
    ]
    assert sum(site["site_ids"] for site in sites) == len(sale_counts)
    assert sum(site["site_sales"] for site in sites) == sum(sale_counts.values())
