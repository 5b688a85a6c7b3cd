"""Computing each team's cluster and its coordinates in three projections from the scaled features."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType

from touchline.keys import COHORT_KEY, TEAM_KEY
from touchline.operators import profiles
from touchline.operators.groups import join_group_summary
from touchline.operators.kmeans import fit_kmeans
from touchline.operators.pca import PrincipalComponents, top_loadings
from touchline.operators.points import SEED, group_points
from touchline.operators.sweep import (
    K_MAX,
    K_MIN,
    SILHOUETTE_TOLERANCE,
    k_sweep,
    select_k,
)
from touchline.operators.tsne import ITERATIONS, LEARNING_RATE, PERPLEXITY, tsne_maps
from touchline.session import run_in_parallel, materialize
from touchline.sources import schemas

PROFILE_SCHEMA = schemas.columns(
    **schemas.TEAM_COLUMNS,
    k=IntegerType(),
    cluster=IntegerType(),
    **{axis: schemas.NUMBER for axes in profiles.CHART_AXES.values() for axis in axes},
)


class SettingsError(ValueError):
    """Raised when the profile settings are invalid for model fitting."""


@dataclass(frozen=True)
class ProfileSettings:
    """Tunable hyperparameters for the profile stage."""

    k_min: int = field(default=K_MIN, metadata={"help": "fewest clusters to try"})
    k_max: int = field(default=K_MAX, metadata={"help": "most clusters to try"})
    tolerance: float = field(
        default=SILHOUETTE_TOLERANCE,
        metadata={"help": "silhouette to give up for a smaller k"},
    )
    seed: int = field(default=SEED, metadata={"help": "seed of k-means and t-SNE"})
    perplexity: float = field(
        default=PERPLEXITY, metadata={"help": "effective neighbours of a team in t-SNE"}
    )
    learning_rate: float = field(
        default=LEARNING_RATE, metadata={"help": "step size of t-SNE"}
    )
    iterations: int = field(
        default=ITERATIONS, metadata={"help": "most steps of t-SNE"}
    )

    def __post_init__(self) -> None:
        if not 2 <= self.k_min <= self.k_max:
            raise SettingsError(
                f"Choose 2 <= k_min <= k_max, not {self.k_min} and {self.k_max}"
            )
        if (
            min(self.tolerance, self.seed) < 0
            or min(self.perplexity, self.iterations) < 1
            or self.learning_rate <= 0
        ):
            raise SettingsError(f"A setting is too small in {self}")


class CohortProfiler:
    """Fits models for every cohort whose distinct team count exceeds both ``k_min`` and the perplexity.

    Each model is fitted lazily and cached, and uses only the scores as input.
    """

    def __init__(
        self, scores: DataFrame, settings: ProfileSettings = ProfileSettings()
    ) -> None:
        self.scores = scores
        self.settings = settings
        self.points = group_points(scores)

    @cached_property
    def sweep(self) -> DataFrame:
        """Inertia and silhouette score for every k evaluated."""
        settings = self.settings
        sweep_results = k_sweep(
            self.points,
            settings.k_min,
            settings.k_max,
            seed=settings.seed,
            tolerance=settings.tolerance,
        )
        return materialize(sweep_results.drop("centres"))

    @cached_property
    def clusters(self) -> DataFrame:
        """Each team's ``cluster`` after refitting k-means with its cohort's selected ``k``."""
        selected_k = materialize(
            select_k(self.sweep, tolerance=self.settings.tolerance).select(
                *COHORT_KEY, "k"
            )
        )
        return materialize(
            join_group_summary(
                fit_kmeans(self.points, selected_k, seed=self.settings.seed).members,
                selected_k,
                COHORT_KEY,
            )
        )

    @cached_property
    def cluster_means(self) -> DataFrame:
        """Each cluster's team count and mean scores."""
        return materialize(
            profiles.compute_group_means(
                self.scores.join(self.clusters, TEAM_KEY), "cluster"
            )
        )

    @cached_property
    def components(self) -> PrincipalComponents:
        """The general, offensive and defensive principal components."""
        return PrincipalComponents(self.points).fitted()

    @cached_property
    def maps(self) -> DataFrame:
        """Each team's coordinates in its cohort's t-SNE embedding."""
        settings = self.settings
        return materialize(
            tsne_maps(
                self.points,
                settings.perplexity,
                settings.learning_rate,
                settings.iterations,
                settings.seed,
            )
        )

    def teams(self) -> DataFrame:
        """Build the profile table by joining cluster assignments, PCA scores and t-SNE coordinates."""
        fit_tasks = [
            lambda: self.clusters,
            lambda: self.components.scores(),
            lambda: self.maps,
        ]
        clusters, pca_scores, embeddings = run_in_parallel(
            self.scores.sparkSession, lambda fit: fit(), fit_tasks
        )
        return (
            clusters.join(pca_scores, TEAM_KEY)
            .join(embeddings, TEAM_KEY)
            .select(PROFILE_SCHEMA.names)
        )

    def cluster_profiles(self) -> DataFrame:
        """Compare each cluster's feature means with those of the other clusters in its cohort."""
        return profiles.compute_profiles_from_means(self.cluster_means, "cluster")

    def cluster_summary(self) -> DataFrame:
        """Return the clusters with their sizes, ranked by their strong and weak features."""
        return profiles.summarize_profiles(self.cluster_profiles(), "cluster")

    def reports(self) -> dict[str, DataFrame]:
        """Return the model diagnostics, keyed by report name."""
        return {
            "k_sweep": self.sweep,
            "cluster_sizes": profiles.compute_group_sizes(self.clusters, "cluster"),
            "cluster_members": self.clusters.select(
                *COHORT_KEY, "cluster", "team", "distance"
            ),
            "cluster_centres": self.cluster_means,
            "cluster_summary": self.cluster_summary(),
            "pca_variance": self.components.variance(),
            "top_loadings": top_loadings(self.components.loadings()),
            "map_divergence": self.maps.select(*COHORT_KEY, "kl_divergence").distinct(),
        }
