import random

from tests.support import assert_same_rows, create_materialized_df
from tierwise.operators.hierarchy import find_account_roots


def walk_to_root(contact_id, parents):
    visited = []
    while parents.get(contact_id) not in (None, contact_id):
        if contact_id in visited:
            return None, None, True
        visited.append(contact_id)
        contact_id = parents[contact_id]
    return contact_id, len(visited), False


def check(spark, parents):
    contacts = create_materialized_df(
        spark, "contact_id bigint, parent_id bigint", parents.items()
    )
    assert_same_rows(
        find_account_roots(contacts),
        [(key, *walk_to_root(key, parents)) for key in parents],
    )


def test_hierarchy_has_no_depth_limit(spark):
    check(spark, {contact_id: contact_id + 1 for contact_id in range(1100)})


def test_flags_cycles_of_any_length_and_their_descendants(spark):
    parents = {0: 0, 1: None}
    for length in (2, 3, 4, 8, 17):
        start = length * 100
        parents |= {
            start + offset: start + (offset + 1) % length for offset in range(length)
        }
        parents |= {start + 50: start, start + 51: start + 50}
    check(spark, parents)


def test_random_hierarchy_with_skewed_parent(spark, large_scale):
    rng = random.Random(5)
    check(
        spark,
        {key: rng.choice([7, None, *rng.sample(range(420), 4)]) for key in range(400)},
    )
