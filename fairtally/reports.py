"""Registry of all read-only warehouse reports, keyed by name."""

from collections.abc import Callable
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from fairtally.analysis import (
    estimates,
    filing_patterns,
    integrity,
    lift,
    locations,
    networks,
    outliers,
    parse_losses,
    reconciliation,
    sensitivity,
    survey_quality,
)
from fairtally.config import CampaignConfig
from fairtally.models import amounts, declines, segments
from fairtally.plans import (
    applications,
    audits,
    completion,
    details,
    directory,
    filings,
    leaderboards,
    milestones,
    scores,
    surveys,
    tasks,
)
from fairtally.sources.warehouse import Source

_REPORTS = (
    tasks.eligible_tasks,
    directory.decode_contacts,
    directory.applicant_identities,
    completion.survey_completion,
    applications.scored_applications,
    applications.application_cooldown_flags,
    surveys.scored_surveys,
    surveys.survey_rule_flags,
    filings.scored_filings,
    filings.filing_rule_flags,
    audits.filing_audit,
    audits.filing_audit_valid,
    audits.filing_audit_invalid,
    audits.application_audit,
    audits.application_audit_valid,
    audits.application_audit_invalid,
    audits.survey_audit,
    audits.survey_audit_valid,
    audits.survey_audit_invalid,
    scores.daily_scores,
    scores.daily_scores_monthly,
    scores.points_ledger,
    leaderboards.manager_summary,
    leaderboards.manager_ranking,
    leaderboards.manager_ranking_monthly,
    leaderboards.bank_ranking,
    leaderboards.bank_ranking_monthly,
    leaderboards.campaign_standings,
    details.valid_filings,
    details.valid_applications,
    details.valid_surveys,
    milestones.qr_milestones,
    milestones.qr_month_report,
    milestones.qr_month_qualified,
    milestones.qr_month_unqualified,
    milestones.qr_month_applications,
    milestones.qr_qualified_applications,
    milestones.qr_unqualified_applications,
    integrity.source_integrity_check,
    parse_losses.parse_loss_report,
    lift.campaign_lift,
    filing_patterns.first_filing_per_phone,
    filing_patterns.address_usage,
    filing_patterns.burst_episodes,
    filing_patterns.filing_restatement,
    filing_patterns.phone_encoding_duplicates,
    filing_patterns.address_variant_overuse,
    filing_patterns.filing_conversion,
    survey_quality.survey_quality_by_manager,
    survey_quality.question_miss_rates,
    survey_quality.blocked_good_surveys,
    locations.filing_location_check,
    reconciliation.rejection_summary,
    reconciliation.audit_scoring_disagreement,
    reconciliation.score_detail_reconciliation,
    reconciliation.roster_gaps,
    reconciliation.attribution_transfers,
    sensitivity.cooldown_sensitivity,
    sensitivity.filing_threshold_sensitivity,
    networks.identity_clusters,
    networks.linked_identity_repeats,
    networks.manager_phone_rings,
    estimates.approx_prospect_reach,
    estimates.approx_survey_duration_quantiles,
    estimates.approx_placeholder_phones,
    outliers.manager_gaming_outliers,
    declines.survey_decline_model,
    amounts.credit_amount_model,
    segments.manager_filing_segments,
)
REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report for report in _REPORTS
}


def default_config(name: str) -> CampaignConfig | None:
    """Return the report's default config, or ``None`` if it takes no ``config`` parameter."""
    parameter = signature(REPORTS[name]).parameters.get("config")
    return parameter and parameter.default


def build_report(
    name: str, spark: SparkSession, source: Source, config: CampaignConfig
) -> DataFrame:
    """Build the report registered as ``name``, passing ``config`` if the report uses one."""
    return (
        REPORTS[name](spark, source, config)
        if default_config(name)
        else REPORTS[name](spark, source)
    )
