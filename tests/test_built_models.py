"""Tests for model and matching jobs on synthetic data with edge cases, checked against brute force or holdout data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from foresift.plans.digits.structure import DigitStructure
from foresift.plans.pharmacy.comparison import PriceComparison
from foresift.plans.pharmacy.matching import ProductMatching
from tests import built
from tests.support import assert_same_rows, to_pandas

pytestmark = pytest.mark.slow

IS_HELD_OUT = f"day(assignment_date) > {built.LABELLED_DAYS - 5}"


@pytest.fixture(scope="module")
def leads_and_events(spark):
    return built.make_leads_and_events(spark)


@pytest.fixture(scope="module")
def images(spark):
    return built.images(spark)


def standardize(pixels, is_training):
    std = pixels[is_training].std(0)
    return (pixels - pixels[is_training].mean(0)) / np.where(std > 0, std, np.inf)


def nearest_neighbour_labels(images_pdf, is_training):
    """Return the label of each image's nearest training image. ``images_pdf`` must be sorted by image ID."""
    features = standardize(np.stack(images_pdf.pixels), is_training)
    return images_pdf.label[is_training].to_numpy()[
        np.linalg.norm(features[:, None] - features[is_training], axis=2).argmin(1)
    ]


def test_digit_pca_and_clustering_match_numpy(images):
    job = DigitStructure(images)
    pixels = np.stack(to_pandas(images.orderBy("image_id")).pixels)
    scaled = standardize(pixels, slice(None))
    _, singular_values, components = np.linalg.svd(scaled)
    loadings = to_pandas(job.loadings)[["pc1_weight", "pc2_weight"]].to_numpy()
    projection = to_pandas(
        job.projection.where("scaling = 'standard'").orderBy("image_id")
    )
    assert to_pandas(job.variance_profile).eigenvalue.tolist() == pytest.approx(
        singular_values**2 / len(pixels), abs=1e-9
    )
    assert np.abs(loadings) == pytest.approx(np.abs(components[:2].T), abs=1e-9)
    assert projection[["pc1", "pc2"]].to_numpy() == pytest.approx(scaled @ loadings)
    assert to_pandas(job.classifier_comparison).accuracy_mean.min() > 0.9
    for _, clusters in to_pandas(job.clusters).groupby("cluster_count"):
        cost = (
            np.square(pixels[:, None] - np.stack(clusters.centre)).sum(2).min(1).sum()
        )
        assert (clusters.image_count.sum(), clusters.total_cost.max()) == pytest.approx(
            (len(pixels), cost)
        )


def test_product_name_variants_match_by_key_and_approximate_similarity(spark):
    price_lists = built.make_offers_and_sheets(spark)
    medians_df = PriceComparison(*price_lists).median_prices
    assert medians_df.columns == ["product_key", "east", "north", "west.ru"]
    assert sorted(map(tuple, medians_df.collect())) == [
        ("мирогаптенол | 50мг | 20 50", 1200.5, 120, 100),
        ("селвин | 30г | 30", None, None, 70),
    ]
    matching = ProductMatching(*price_lists)
    assert matching.similar_names.where("name_a != name_b").count() == 2
    assert_same_rows(matching.similar_names_approx, matching.similar_names)
