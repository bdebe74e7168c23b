"""Job registry. Each job takes a SparkSession and the input directory, and returns its result."""

from vitalake.incremental.catalog_editions import catalog_refresh
from vitalake.incremental.history import discharge_history
from vitalake.incremental.late_deaths import mortality_late_merge
from vitalake.incremental.snapshot_diff import discharge_snapshot_diff
from vitalake.incremental.source_refresh import discharge_source_refresh
from vitalake.incremental.upsert import discharge_upsert
from vitalake.indicators.beds import (
    approx_stay_quantiles,
    daily_bed_census,
    hospital_peak_occupancy,
    length_of_stay_summary,
)
from vitalake.indicators.causes import cause_chapter_shares, leading_causes
from vitalake.indicators.hospitals import (
    approx_hospital_reach,
    frequent_hospital_diagnoses,
    hospital_adjusted_fatality,
    hospital_catchment_regions,
)
from vitalake.indicators.life_tables import (
    life_expectancy_gain,
    population_ageing,
    premature_death_risk,
    years_of_life_lost,
)
from vitalake.indicators.publication import (
    age_band_wide_export,
    protected_public_tables,
    stay_microdata_release,
)
from vitalake.indicators.rates import (
    age_standardized_mortality,
    burden_by_stratum,
    crude_rates_rollup,
    mortality_change_decomposition,
    mortality_trend,
    standardized_discharge_ratio,
)
from vitalake.indicators.timing import excess_deaths, registration_delay
from vitalake.models.case_mix import hospital_case_mix_clusters
from vitalake.models.fuzzy_linkage import probabilistic_death_linkage
from vitalake.models.linkage import death_discharge_linkage
from vitalake.models.predictions import (
    death_projection,
    hospital_death_model,
    ill_defined_cause_model,
    length_of_stay_model,
)
from vitalake.models.raking import population_raking
from vitalake.models.redistribution import unknown_deaths_redistribution
from vitalake.models.smoothing import municipal_smoothed_risk
from vitalake.patients.comorbidity import comorbidity_patterns
from vitalake.patients.episodes import care_episodes, recurrence_free_survival
from vitalake.patients.readmissions import thirty_day_readmissions
from vitalake.patients.transfers import hospital_transfer_hubs
from vitalake.plans.catalog_files import catalog_load
from vitalake.plans.discharges import discharge_counts, discharge_detail
from vitalake.plans.from_files import (
    discharge_files_union,
    discharges_from_files,
    downloads_to_silver,
    mortality_from_files,
    population_from_files,
)
from vitalake.plans.landing import archive_landing
from vitalake.plans.mortality import mortality_counts, mortality_detail
from vitalake.plans.population import population_by_age_band, population_totals
from vitalake.plans.silver import silver_build, silver_build_resume
from vitalake.quality.bronze import (
    archive_members,
    bronze_file_layouts,
    bronze_malformed_lines,
    bronze_snapshots,
)
from vitalake.quality.codes import miswritten_circulatory_codes, unmatched_codes
from vitalake.quality.deaths import (
    age_rule_impact,
    death_age_heaping,
    death_age_mismatches,
    death_unknown_values,
)
from vitalake.quality.discharges import (
    discharge_audit_sample,
    discharge_date_formats,
    discharge_integer_audit,
    discharge_repeated_ids,
    stay_length_mismatches,
)
from vitalake.quality.population import population_checks
from vitalake.quality.quarantine import discharge_quarantine, mortality_quarantine
from vitalake.quality.reporting import (
    discharge_source_drift,
    hospital_reporting_gaps,
    late_reported_stays,
    month_first_date_repair,
)
from vitalake.streaming.corrections import stream_current_discharge_counts
from vitalake.streaming.deaths import stream_monthly_death_rates
from vitalake.streaming.discharges import (
    stream_discharge_detail,
    stream_weekly_admissions,
)
from vitalake.streaming.downloads import stream_archive_landing

JOB_GROUPS = {
    "Building the layers": (
        archive_landing,
        catalog_load,
        mortality_detail,
        mortality_counts,
        population_totals,
        population_by_age_band,
        discharge_detail,
        discharge_counts,
        silver_build,
        silver_build_resume,
        mortality_from_files,
        population_from_files,
        discharges_from_files,
        downloads_to_silver,
        discharge_files_union,
    ),
    "Data quality": (
        bronze_snapshots,
        bronze_file_layouts,
        bronze_malformed_lines,
        archive_members,
        mortality_quarantine,
        discharge_quarantine,
        death_unknown_values,
        age_rule_impact,
        death_age_mismatches,
        death_age_heaping,
        discharge_date_formats,
        discharge_integer_audit,
        stay_length_mismatches,
        month_first_date_repair,
        discharge_source_drift,
        hospital_reporting_gaps,
        late_reported_stays,
        discharge_repeated_ids,
        discharge_audit_sample,
        unmatched_codes,
        miswritten_circulatory_codes,
        population_checks,
    ),
    "Keeping results current": (
        discharge_source_refresh,
        discharge_upsert,
        discharge_snapshot_diff,
        discharge_history,
        catalog_refresh,
        mortality_late_merge,
    ),
    "Streams": (
        stream_archive_landing,
        stream_discharge_detail,
        stream_current_discharge_counts,
        stream_weekly_admissions,
        stream_monthly_death_rates,
    ),
    "Indicators": (
        burden_by_stratum,
        crude_rates_rollup,
        age_standardized_mortality,
        standardized_discharge_ratio,
        mortality_trend,
        mortality_change_decomposition,
        years_of_life_lost,
        premature_death_risk,
        life_expectancy_gain,
        population_ageing,
        excess_deaths,
        registration_delay,
        leading_causes,
        cause_chapter_shares,
        hospital_adjusted_fatality,
        hospital_catchment_regions,
        approx_hospital_reach,
        frequent_hospital_diagnoses,
        length_of_stay_summary,
        daily_bed_census,
        hospital_peak_occupancy,
        approx_stay_quantiles,
        age_band_wide_export,
        protected_public_tables,
        stay_microdata_release,
    ),
    "Following patients": (
        care_episodes,
        thirty_day_readmissions,
        recurrence_free_survival,
        hospital_transfer_hubs,
        comorbidity_patterns,
    ),
    "Models": (
        death_discharge_linkage,
        probabilistic_death_linkage,
        unknown_deaths_redistribution,
        population_raking,
        municipal_smoothed_risk,
        hospital_death_model,
        length_of_stay_model,
        death_projection,
        ill_defined_cause_model,
        hospital_case_mix_clusters,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
