"""Design-based estimates of domain means and quantiles, with standard errors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from hearthline.functions.aggregates import weighted_mean
from hearthline.functions.columns import (
    columns,
    double_array_literal,
    literal,
    alias_expressions,
    struct_array,
)
from hearthline.functions.student import t_critical_95
from hearthline.operators.linking import join_group_statistics, materialize_statistics
from hearthline.operators.quantiles import (
    values_at_cumulative_weights,
    weighted_quantiles,
)


@dataclass(frozen=True)
class SurveyDesign:
    """A survey design in which every row is its own sampling unit, without strata or finite-population correction.

    ``units`` must hold the full sample, including unusable rows, because every standard error depends
    on the sample size. Select domains with ``by``, never by filtering beforehand. Estimators scan the
    sample more than once, so it should be a stored or staged table.
    """

    units: DataFrame
    weight: str

    @cached_property
    def size(self) -> int:
        return self.units.count()

    @property
    def correction(self) -> float | None:
        """Bessel's correction ``n / (n - 1)``, applied to every variance; None with fewer than two units."""
        return self.size / (self.size - 1) if self.size > 1 else None

    def means(
        self,
        values: Mapping[str, str],
        by: Sequence[str] = (),
        where: str = "true",
        given: DataFrame | None = None,
        centres: Mapping[str, str] | None = None,
        complete_cases: bool = False,
        **extra_aggs: str,
    ) -> DataFrame:
        """Return ``n_rows``, each weighted mean ``<name>`` and its linearised standard error ``se_<name>`` per domain.

        Only units that have a positive weight and satisfy ``where`` are included. Values may reference
        ``given``, a table of group statistics that is joined to the sample on their shared columns and
        treated as fixed. ``extra_aggs`` are additional aggregates to return. A unit with a null value is
        excluded from that mean only, or from all means if ``complete_cases`` is set.

        Sums of squares are centred to avoid catastrophic cancellation. By default, a first pass
        computes the domain means as centres. To skip that pass, supply ``centres``: one expression per
        value, constant within a domain and similar in magnitude to the mean. Missing entries default to 0.
        """
        df = self.units.filter(f"{self.weight} > 0 AND ({where})")
        if given is not None:
            df = join_group_statistics(
                df, given, [name for name in given.columns if name in df.columns]
            )
        if complete_cases:
            df = df.filter(_all_not_null(values))
        if centres is None:
            centres = {name: f"centre_{name}" for name in values}
            first_pass_aggs = {
                centres[name]: weighted_mean(value, self.weight)
                for name, value in values.items()
            }
            df = join_group_statistics(
                df, df.groupBy(*by).agg(*columns(first_pass_aggs)), by
            )
        agg_exprs = {"n_rows": "count(*)"} | extra_aggs
        for name, value in values.items():
            agg_exprs |= self._mean_and_error(
                name, f"double({value})", centres.get(name, "0D")
            )
        return df.groupBy(*by).agg(*columns(agg_exprs))

    def covariances(
        self, values: Mapping[str, str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the estimates ``mean_a`` and ``mean_b`` and their ``covariance`` per domain and ordered value pair.

        ``n_rows`` counts the units used: those with a positive weight and no null values. ``n_dropped`` counts the rest.
        """
        weight = f"IF({self.weight} > 0 AND {_all_not_null(values)}, double({self.weight}), NULL)"
        df = self.units.selectExpr(
            *by,
            f"{weight} AS weight",
            *alias_expressions(
                {
                    name: f"IF({weight} > 0, double({value}), NULL)"
                    for name, value in values.items()
                }
            ),
        )
        first_pass_aggs = {
            "n_rows": "count(weight)",
            "n_dropped": "count(*) - count(weight)",
        } | {
            f"mean_{name}": f"IF(min({name}) = max({name}), min({name}), {weighted_mean(name, 'weight')})"
            for name in values
        }
        with_means = join_group_statistics(
            df.filter("weight > 0"), df.groupBy(*by).agg(*columns(first_pass_aggs)), by
        )

        def build_matrix_entry(a: str, b: str) -> dict[str, str]:
            cross_product = " * ".join(
                f"weight * ({name} - mean_{name})" for name in sorted((a, b))
            )
            return {
                "variable_a": literal(a),
                "variable_b": literal(b),
                "n_rows": "max(n_rows)",
                "n_dropped": "max(n_dropped)",
                "mean_a": f"max(mean_{a})",
                "mean_b": f"max(mean_{b})",
                "covariance": f"{literal(self.correction)} * sum({cross_product}) / pow(sum(weight), 2)",
            }

        matrix = struct_array(
            *(build_matrix_entry(a, b) for a in values for b in values)
        )
        return (
            with_means.groupBy(*by)
            .agg(*columns({"matrix": matrix}))
            .selectExpr(*by, "inline(matrix)")
        )

    def quantiles(
        self, value: str, probabilities: Sequence[float], by: Sequence[str] = ()
    ) -> DataFrame:
        """Return each domain's ``quantiles`` array, using the step rule."""
        return weighted_quantiles(
            self.units, value, self.weight, probabilities, by
        ).select(*by, "quantiles")

    def quantile_errors(
        self, value: str, probabilities: Sequence[float], by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the quantile ``estimate`` and its standard error ``se`` per domain and ``probability``.

        Uses Woodruff's (1952) method: the 95% confidence interval for the share at or below the estimate
        is mapped through the inverse CDF. The standard error is null for a single-unit domain, or if
        that interval extends outside [0, 1].
        """
        intervals = materialize_statistics(
            self._share_intervals(value, probabilities, by)
        )
        bounds = "concat(intervals.low, intervals.high)"
        target_weight = "coalesce(point, 0) * total_weight"
        endpoints = values_at_cumulative_weights(
            self.units,
            value,
            self.weight,
            bounds,
            target_weight,
            by,
            parameters=intervals,
        )
        width = f"(found[place + {len(probabilities)}] - found[place])"
        output_exprs = {
            "probability": f"{double_array_literal(probabilities)}[place]",
            "estimate": "estimate",
            "se": f"IF(low >= 0 AND high <= 1, {width} / (2 * t), NULL)",
        }
        return (
            join_group_statistics(endpoints, intervals, by)
            .selectExpr("*", "inline(intervals)")
            .selectExpr(*by, *alias_expressions(output_exprs))
        )

    def _share_intervals(
        self, value: str, probabilities: Sequence[float], by: Sequence[str]
    ) -> DataFrame:
        """Return ``intervals`` per domain: each quantile with a 95% confidence interval for the share at or below it."""
        quantiles = self.quantiles(value, probabilities, by)
        shares = self.means(
            {"share": f"int({value} <= estimate)"},
            [*by, "place", "estimate"],
            where=f"{value} IS NOT NULL",
            given=quantiles.selectExpr(
                *by, "posexplode(quantiles) AS (place, estimate)"
            ),
            centres={},
        ).selectExpr("*", f"{t_critical_95('n_rows - 1')} AS t")
        interval = "struct(place, estimate, t, share - t * se_share AS low, share + t * se_share AS high)"
        return shares.groupBy(*by).agg(
            *columns({"intervals": f"sort_array(collect_list({interval}))"})
        )

    def _mean_and_error(self, name: str, value: str, centre: str) -> dict[str, str]:
        weight = f"IF({value} IS NULL, NULL, double({self.weight}))"
        weighted_deviation = f"({weight} * ({value} - {centre}))"
        mean_offset = f"(sum({weighted_deviation}) / sum({weight}))"
        sum_of_squares = (
            f"sum({weighted_deviation} * {weighted_deviation}) - 2 * {mean_offset} * sum({weight} * {weighted_deviation})"
            f" + {mean_offset} * {mean_offset} * sum({weight} * {weight})"
        )
        correction = literal(self.correction)
        is_constant = f"min({value}) = max({value})"
        return {
            name: f"IF({is_constant}, min({value}), max({centre}) + {mean_offset})",
            f"se_{name}": f"sqrt({correction} * IF({is_constant}, 0D, greatest({sum_of_squares}, 0D))) / sum({weight})",
        }


def _all_not_null(values: Mapping[str, str]) -> str:
    return " AND ".join(f"({value}) IS NOT NULL" for value in values.values())
