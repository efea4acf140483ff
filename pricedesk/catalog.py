"""Job registry, grouped by domain. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from pricedesk.loads.archive import daily_source_archive
from pricedesk.loads.cost_history import cost_history_merge
from pricedesk.loads.events import event_payload_catalog
from pricedesk.loads.order_lines import order_lines_ingest
from pricedesk.loads.report import report_refresh
from pricedesk.loads.scrapes import competitor_scrapes_upsert
from pricedesk.loads.search_window import top_searched_turnover
from pricedesk.models.cannibalization import (
    campaign_net_uplift,
    promo_cannibalization,
    store_campaign_net_uplift,
)
from pricedesk.models.categories import category_classifier
from pricedesk.models.elasticity import price_elasticity
from pricedesk.models.forecast import weekly_demand_forecast
from pricedesk.models.matches import match_classifier
from pricedesk.models.recommendation import price_recommendation
from pricedesk.models.segments import sku_pricing_segments
from pricedesk.plans.competitors.comparison import (
    competitor_comparison,
    implausible_competitor_prices,
)
from pricedesk.plans.competitors.link_health import curated_link_health
from pricedesk.plans.competitors.matches import (
    approx_name_candidates,
    best_name_match,
    one_to_one_matches,
    product_identity_groups,
)
from pricedesk.plans.competitors.matrix import (
    competitor_price_matrix,
    curated_price_matrix,
    matched_price_matrix,
)
from pricedesk.plans.competitors.pages import (
    competitor_discount_depth,
    competitor_price_changes,
    competitor_prices_filled,
    scrape_price_outliers,
)
from pricedesk.plans.competitors.position import market_price_position
from pricedesk.plans.competitors.product_days import key_product_price_watch
from pricedesk.plans.competitors.response import competitor_price_response
from pricedesk.plans.costs.margins import cost_pass_through, top_loss_makers
from pricedesk.plans.costs.outliers import suspect_costs
from pricedesk.plans.costs.validity import cost_validity_intervals, order_line_costs
from pricedesk.plans.products.attributes import product_attributes
from pricedesk.plans.products.bundles import combo_candidates, pack_savings
from pricedesk.plans.products.nested_packs import (
    nested_pack_costs,
    nested_pack_explosion,
)
from pricedesk.plans.promotions.calendar import daily_promotions, promo_feed_conflicts
from pricedesk.plans.promotions.regular_prices import overstated_regular_prices
from pricedesk.plans.promotions.spells import promo_spells, promo_uplift
from pricedesk.plans.report.bridge import margin_bridge
from pricedesk.plans.report.competition import (
    competitor_coverage,
    overpriced_top_searched,
    weekly_price_index,
)
from pricedesk.plans.report.editions import report_edition, report_restatements
from pricedesk.plans.report.performance import (
    abc_class_review,
    campaign_performance,
    margin_rollup,
    weekly_price_cost_inflation,
)
from pricedesk.plans.report.publish import (
    price_comparison_report,
    price_comparison_report_basic,
    price_comparison_report_legacy,
    report_publish_gate,
    report_sku_lookup,
)
from pricedesk.plans.report.quotes import cart_price_quotes
from pricedesk.plans.report.steps import report_steps_in_sql
from pricedesk.plans.sales.allocation import (
    allocation_reconciliation,
    pack_revenue_allocation,
)
from pricedesk.plans.sales.audit import source_gap_audit
from pricedesk.plans.sales.customers import (
    coupon_revenue_breakdown,
    leader_cluster_transitions,
    wholesale_price_gap,
)
from pricedesk.plans.sales.daily import daily_sku_sales
from pricedesk.plans.sales.enrichment import enriched_order_lines, pack_expanded_lines
from pricedesk.plans.sales.estimates import (
    approx_rolling_leader_reach,
    approx_unit_price_quantiles,
)
from pricedesk.plans.sales.facilities import facility_price_gap
from pricedesk.plans.sales.history import price_cost_lookback, simulated_list_prices
from pricedesk.plans.sales.lines import order_lines_preview
from pricedesk.plans.search.behaviour import (
    search_funnel_daily,
    search_term_completions,
    unmet_search_terms,
)
from pricedesk.plans.search.demand import (
    search_cart_matches,
    search_demand_estimates,
    top_searched_by_promo,
    top_searched_products,
    top_searched_products_exact,
)
from pricedesk.plans.search.estimates import approx_frequent_terms, approx_term_sessions
from pricedesk.plans.search.events import (
    cart_add_lines,
    final_app_searches,
    latest_app_searches,
)
from pricedesk.streaming.ingest import stream_app_events_ingest
from pricedesk.streaming.orders import stream_daily_revenue, stream_undercut_alerts
from pricedesk.streaming.prices import stream_latest_competitor_price
from pricedesk.streaming.searches import (
    stream_search_cart_attribution,
    stream_trending_search_terms,
)
from pricedesk.streaming.visits import stream_app_visits

JOBS_BY_DOMAIN = {
    "report": (
        price_comparison_report,
        price_comparison_report_basic,
        price_comparison_report_legacy,
        report_publish_gate,
        report_sku_lookup,
        cart_price_quotes,
        report_steps_in_sql,
        report_edition,
        report_restatements,
        weekly_price_index,
        overpriced_top_searched,
        competitor_coverage,
        margin_rollup,
        margin_bridge,
        weekly_price_cost_inflation,
        abc_class_review,
        campaign_performance,
    ),
    "sales": (
        order_lines_preview,
        pack_expanded_lines,
        enriched_order_lines,
        daily_sku_sales,
        pack_revenue_allocation,
        simulated_list_prices,
        price_cost_lookback,
        source_gap_audit,
        coupon_revenue_breakdown,
        wholesale_price_gap,
        facility_price_gap,
        leader_cluster_transitions,
        allocation_reconciliation,
        approx_unit_price_quantiles,
        approx_rolling_leader_reach,
    ),
    "costs": (
        cost_validity_intervals,
        order_line_costs,
        top_loss_makers,
        cost_pass_through,
        suspect_costs,
    ),
    "promotions": (
        daily_promotions,
        promo_spells,
        promo_uplift,
        promo_feed_conflicts,
        overstated_regular_prices,
    ),
    "competitors": (
        curated_price_matrix,
        best_name_match,
        matched_price_matrix,
        competitor_price_matrix,
        competitor_comparison,
        market_price_position,
        key_product_price_watch,
        implausible_competitor_prices,
        competitor_price_changes,
        competitor_discount_depth,
        competitor_prices_filled,
        curated_link_health,
        competitor_price_response,
        scrape_price_outliers,
        product_identity_groups,
        one_to_one_matches,
        approx_name_candidates,
    ),
    "search": (
        top_searched_products,
        top_searched_products_exact,
        top_searched_by_promo,
        latest_app_searches,
        final_app_searches,
        cart_add_lines,
        search_cart_matches,
        search_demand_estimates,
        unmet_search_terms,
        search_funnel_daily,
        search_term_completions,
        approx_term_sessions,
        approx_frequent_terms,
    ),
    "products": (
        pack_savings,
        combo_candidates,
        product_attributes,
        nested_pack_explosion,
        nested_pack_costs,
    ),
    "loads": (
        report_refresh,
        daily_source_archive,
        top_searched_turnover,
        event_payload_catalog,
        order_lines_ingest,
        competitor_scrapes_upsert,
        cost_history_merge,
    ),
    "streams": (
        stream_app_events_ingest,
        stream_daily_revenue,
        stream_latest_competitor_price,
        stream_undercut_alerts,
        stream_trending_search_terms,
        stream_search_cart_attribution,
        stream_app_visits,
    ),
    "models": (
        price_elasticity,
        weekly_demand_forecast,
        match_classifier,
        category_classifier,
        sku_pricing_segments,
        price_recommendation,
        promo_cannibalization,
        campaign_net_uplift,
        store_campaign_net_uplift,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_DOMAIN.values() for job in jobs}
