import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starmart.operators.baskets import pair_counts
from starmart.operators.components import connected_components, edges_by_shared_token
from starmart.operators.median import exact_median
from starmart.operators.similarity import find_similar_texts
from tests.brute_force import brute_force_components, edit_distance
from tests.support import create_df, collect_sorted_rows


def test_median_is_exact_across_distributions(spark):
    rng = random.Random(5)
    groups = {
        "single": [3.5],
        "far apart": [0.001, 9e11],
        "all equal": [7.0] * 40,
        "one band": [100 + n / 1e6 for n in range(30)],
        "odd": [rng.lognormvariate(10, 2) for _ in range(501)],
        "even": [float(rng.randrange(1, 9)) for _ in range(500)],
    }
    df = create_df(
        spark, [(k, v) for k in groups for v in groups[k]], "name string, value double"
    )
    expected = {name: statistics.median(values) for name, values in groups.items()}
    assert dict(collect_sorted_rows(exact_median(df, "name", "value"))) == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2300, 2600)) for _ in range(280)
    ]
    components = defaultdict(set)
    for node, component_id in collect_sorted_rows(
        connected_components(create_df(spark, edges, "a bigint, b bigint"))
    ):
        components[component_id].add(node)
    assert set(map(frozenset, components.values())) == brute_force_components(edges)


def test_shared_token_edge_count_does_not_exceed_node_count(spark):
    node_tokens = [(n, "common") for n in range(500)] + [
        (900, None),
        (901, None),
        (902, "rare"),
    ]
    edges = collect_sorted_rows(
        edges_by_shared_token(
            create_df(spark, node_tokens, "id int, token string"), "id", "token"
        )
    )
    assert len(edges) <= 500
    assert brute_force_components(edges) == {frozenset(range(500))}


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        char = rng.choice(["", "a", "ž", "車", "🚗"])
        text = text[:position] + char + text[position + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("crowded", [64, 2])
def test_similar_texts_match_brute_force(spark, crowded):
    # Synthetic strings with injected typos; the last two stems share a long suffix.
    rng = random.Random(11)
    suffix = " trading and leasing company, limited"
    stems = [
        "",
        "ab",
        "aaaaaaa",
        "ash 自動車",
        "birch motor co.",
        "elm" + suffix,
        "oak" + suffix,
    ]
    texts = {
        apply_random_edits(rng, stem, rng.randint(0, 3))
        for stem in stems
        for _ in range(30)
    }
    expected = [
        (a, b, distance)
        for a, b in combinations(sorted(texts), 2)
        if abs(len(a) - len(b)) <= 2 and (distance := edit_distance(a, b)) <= 2
    ]
    df = create_df(spark, [(text,) for text in [*texts, *texts, None]], "text string")
    assert collect_sorted_rows(find_similar_texts(df, crowded)) == expected


@pytest.mark.parametrize("tile", [7, 1024])
def test_pairs_are_counted_once_per_basket_regardless_of_tile_size(spark, tile):
    rng = random.Random(13)
    baskets = [rng.sample(range(60), rng.choice([1, 2, 5, 50])) for _ in range(40)]
    baskets.append(list(range(1000)))
    duplicated_rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    df = create_df(spark, duplicated_rows, "basket int, item int")
    pairs = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = sorted((*pair, count) for pair, count in pairs.items() if count >= 3)
    actual_df = pair_counts(df, ["basket"], "item", min_baskets=3, tile=tile)
    assert (
        collect_sorted_rows(actual_df, "item_a", "item_b", "baskets_both") == expected
    )
