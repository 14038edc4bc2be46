"""Tests for identity jobs on small snapshots. All account and phone numbers are synthetic."""

import pytest

from crowdlens.plans.identity import lasting_index, neighbours, one_id, risk_groups
from crowdlens.sources.csv_graph import EDGE_SCHEMA, VERTEX_SCHEMA, write_csv
from tests.support import assert_rows_equal

DAY_1 = "2021-01-01"
DAY_2 = "2021-01-02"
DAY_3 = "2021-01-03"


@pytest.fixture
def with_links(table, workspace_of):
    schema = "uid string, link_type string, link_value string, cnt bigint, dt string"
    return lambda links: workspace_of(identity_link=table(links, schema))


def make_phone_links(day, pairs):
    """Build link rows from pairs of single-character account and phone IDs, such as ``"a1 b1"``."""
    return [(uid, "mobile", phone, None, day) for uid, phone in pairs.split()]


def test_account_and_phone_with_same_value_are_distinct_vertices(with_links):
    invalid_links = [
        ("", "mobile", "2", None, DAY_1),
        ("4", "mobile", None, None, DAY_1),
    ]
    workspace = with_links([*make_phone_links(DAY_1, "12 23"), *invalid_links])
    for _ in range(2):
        risk_groups.publish_risk_groups(workspace, DAY_1)
    expected = [
        ("uid", "1", "1", 2),
        ("mobile", "2", "1", 2),
        ("uid", "2", "2", 2),
        ("mobile", "3", "2", 2),
    ]
    assert_rows_equal(workspace.table("risk_group").read().drop("dt"), expected)
    assert_rows_equal(
        workspace.table("risk_vertex_index").read().select("vertex_id"),
        [(0,), (1,), (2,), (3,)],
    )


def test_group_with_replaced_member_is_marked_changed(with_links):
    workspace = with_links(
        make_phone_links(DAY_1, "a1 b1 c2 d2") + make_phone_links(DAY_2, "a1 e1 c3 d3")
    )
    assert_rows_equal(
        risk_groups.compare_risk_groups(workspace, DAY_1, DAY_2),
        [
            ("a", "a", "a", 2, 2, "changed"),
            ("b", "a", None, 2, None, "gone"),
            ("c", "c", "c", 2, 2, "same"),
            ("d", "c", "c", 2, 2, "same"),
            ("e", None, "a", None, 2, "new"),
        ],
    )
    assert_rows_equal(
        workspace.table("risk_group").read().select("dt").distinct(),
        [(DAY_1,), (DAY_2,)],
    )


@pytest.mark.parametrize(("max_hops", "nlist"), [(2, "b"), (4, "b,c"), (6, "b,c,d")])
def test_max_hops_limits_neighbour_list(with_links, max_hops, nlist):
    neighbours_df = neighbours.publish_risk_neighbours(
        with_links(make_phone_links(DAY_1, "a1 a1 b1 b2 c2 c3 d3 e4 e4")),
        DAY_1,
        max_hops,
    )
    assert_rows_equal(
        neighbours_df.filter("uid IN ('a', 'e')"), [("a", nlist, max_hops // 2)]
    )


def test_csv_edges_to_unknown_vertices_are_ignored(table, workspace_of, tmp_path):
    vertices = [("a", "uid"), ("b", "uid"), ("c", "uid"), (' x,"y" ', "nick")]
    edges = [
        (' x,"y" ', "a", "nick"),
        ("b", ' x,"y" ', "nick"),
        ("gone", "b", "nick"),
        ("gone", "c", "nick"),
    ]
    write_csv(table(vertices, VERTEX_SCHEMA), str(tmp_path / "v"))
    write_csv(table(edges, EDGE_SCHEMA), str(tmp_path / "e"))
    neighbours_df = neighbours.neighbours_from_csv(
        workspace_of(), str(tmp_path / "v"), str(tmp_path / "e")
    )
    assert_rows_equal(neighbours_df, [("a", "b"), ("b", "a")])


def test_infrequent_device_logins_do_not_merge_identities(with_links):
    logins = [
        ("a", "p", 30),
        ("b", "q", 30),
        ("a", "q", 2),
        ("c", "q", 1),
        ("d", "q", None),
    ]
    workspace = with_links(
        [(uid, "hdid", hdid, days, DAY_1) for uid, hdid, days in logins]
    )
    groups_df = one_id.publish_identities(workspace, DAY_1)
    assert_rows_equal(
        groups_df.select("vertex_value", "group_value"),
        [("a", "a"), ("p", "a"), ("b", "b"), ("q", "b")],
    )


def test_vertex_ids_are_stable_across_snapshots_and_reruns(with_links):
    workspace = with_links(
        make_phone_links(DAY_1, "b2")
        + make_phone_links(DAY_2, "c2")
        + make_phone_links(DAY_3, "a1")
    )
    initial_rows = [("mobile", "2", 0, DAY_1, DAY_1), ("uid", "b", 1, DAY_1, DAY_1)]
    assert_rows_equal(lasting_index.merge_snapshots(workspace, DAY_1), initial_rows)
    new_rows = [
        ("uid", "c", 2, DAY_2, DAY_2),
        ("mobile", "1", 3, DAY_3, DAY_3),
        ("uid", "a", 4, DAY_3, DAY_3),
    ]
    for _ in range(2):
        assert_rows_equal(
            lasting_index.merge_snapshots(workspace),
            [("mobile", "2", 0, DAY_1, DAY_2), initial_rows[1], *new_rows],
        )


def test_late_arriving_snapshot_is_indexed(with_links):
    on_time_links = make_phone_links(DAY_1, "a1") + make_phone_links(DAY_3, "c1")
    lasting_index.merge_snapshots(with_links(on_time_links))
    existing_rows = [
        ("mobile", "1", 0, DAY_1, DAY_3),
        ("uid", "a", 1, DAY_1, DAY_1),
        ("uid", "c", 2, DAY_2, DAY_3),
    ]
    index_df = lasting_index.merge_snapshots(
        with_links(on_time_links + make_phone_links(DAY_2, "b1 c1"))
    )
    assert_rows_equal(index_df, [*existing_rows, ("uid", "b", 3, DAY_2, DAY_2)])


def test_neighbours_are_filtered_by_vertex_type(with_links):
    workspace = with_links(
        [*make_phone_links(DAY_1, "a1 b1 b2 c3"), ("a", "hdid", "p", 1, DAY_1)]
    )
    neighbours_df = neighbours.list_typed_neighbours(workspace, DAY_1, "hdid", "mobile")
    assert_rows_equal(neighbours_df, [("hdid:p", ["mobile:1", "mobile:2"])])
    with pytest.raises(ValueError, match="vertex type"):
        neighbours.trace_typed_paths(workspace, DAY_1, "hdid", "fax")
