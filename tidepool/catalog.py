"""Catalogue of the jobs by name, each a function of ``(spark, root)`` returning a DataFrame."""

from __future__ import annotations

from tidepool.plans import seismic
from tidepool.streaming import arrivals
from tidepool.streaming import bounces as bounce_streams
from tidepool.streaming import jobs as streaming_jobs
from tidepool.streaming import orders as order_streams
from tidepool.streaming import sessions as session_streams
from tidepool.streaming import stateful, upserts
from tidepool.streaming import warehouse as warehouse_streams
from tidepool.plans import clicks, dimensions, logs, reports, sensors, text, topics, trade, traffic, warehouse

JOBS = {
    "parse_sensor_lines": sensors.parse_sensor_lines,
    "sensor_project": sensors.sensor_project,
    "sensor_filter": sensors.sensor_filter,
    "sensor_flat_map": sensors.sensor_flat_map,
    "sensor_side_outputs": sensors.sensor_side_outputs,
    "sensor_custom_partition": sensors.sensor_custom_partition,
    "sensor_union": sensors.sensor_union,
    "sensor_threshold_co_map": sensors.sensor_threshold_co_map,
    "running_sum": sensors.running_sum,
    "running_max_by": sensors.running_max_by,
    "running_reduce": sensors.running_reduce,
    "running_avg": sensors.running_avg,
    "running_value_counts": sensors.running_value_counts,
    "expiring_value_counts": sensors.expiring_value_counts,
    "running_count": sensors.running_count,
    "jump_alerts": sensors.jump_alerts,
    "running_top3": sensors.running_top3,
    "tumbling_window_count": sensors.tumbling_window_count,
    "tumbling_window_all": sensors.tumbling_window_all,
    "sliding_window_count": sensors.sliding_window_count,
    "gapped_window_count": sensors.gapped_window_count,
    "session_window_count": sensors.session_window_count,
    "dynamic_session_window": sensors.dynamic_session_window,
    "count_window": sensors.count_window,
    "sliding_count_window": sensors.sliding_count_window,
    "arrival_time_window": sensors.arrival_time_window,
    "window_aggregate": sensors.window_aggregate,
    "window_apply": sensors.window_apply,
    "window_top_n": sensors.window_top_n,
    "keyed_timers": sensors.keyed_timers,
    "sensor_stream_join": sensors.sensor_stream_join,
    "sensor_window_join": sensors.sensor_window_join,
    "sensor_interval_join": sensors.sensor_interval_join,
    "interval_join_late_rows": sensors.interval_join_late_rows,
    "threshold_alerts": sensors.threshold_alerts,
    "late_data_classify": sensors.late_data_classify,
    "behaviour_log_split": logs.behaviour_log_split,
    "page_log_detail": logs.page_log_detail,
    "display_detail": logs.display_detail,
    "action_detail": logs.action_detail,
    "error_log_detail": logs.error_log_detail,
    "unique_visitor_detail": logs.unique_visitor_detail,
    "bounce_detail": logs.bounce_detail,
    "keyword_page_view_window": traffic.keyword_page_view_window,
    "channel_page_view_window": traffic.channel_page_view_window,
    "home_detail_visitor_window": traffic.home_detail_visitor_window,
    "user_login_window": traffic.user_login_window,
    "visitors_by_channel": traffic.visitors_by_channel,
    "cart_add_detail": trade.cart_add_detail,
    "coupon_claim_detail": trade.coupon_claim_detail,
    "coupon_order_detail": trade.coupon_order_detail,
    "coupon_payment_detail": trade.coupon_payment_detail,
    "favorite_add_detail": trade.favorite_add_detail,
    "comment_detail": trade.comment_detail,
    "user_register_detail": trade.user_register_detail,
    "user_register_window": trade.user_register_window,
    "cart_add_user_window": trade.cart_add_user_window,
    "daily_cart_user_total": trade.daily_cart_user_total,
    "order_preprocess": trade.order_preprocess,
    "order_detail_fact": trade.order_detail_fact,
    "order_cancel_detail": trade.order_cancel_detail,
    "payment_success_detail": trade.payment_success_detail,
    "order_refund_detail": trade.order_refund_detail,
    "refund_payment_success": trade.refund_payment_success,
    "config_snapshot": dimensions.config_snapshot,
    "dimension_sync": dimensions.dimension_sync,
    "business_table_snapshot": dimensions.business_table_snapshot,
    "enrich_order_details": dimensions.enrich_order_details,
    "trademark_category_refund_window": dimensions.trademark_category_refund_window,
    "hot_items": clicks.hot_items,
    "word_count": text.word_count,
    "log_topic_replay": topics.log_topic_replay,
    "log_route_records": topics.log_route_records,
    "keyed_sensor_records": topics.keyed_sensor_records,
    "segy_catalog": seismic.segy_catalog,
    "segy_counts": seismic.segy_counts,
    "segy_trace_headers": seismic.segy_trace_headers,
    "segy_decode_samples": seismic.segy_decode_samples,
    "segy_to_parquet": seismic.segy_to_parquet,
    "segy_range_read": seismic.segy_range_read,
    "word_count_streaming": streaming_jobs.word_count_streaming,
    "log_relay_exactly_once": streaming_jobs.log_relay_exactly_once,
    "dated_file_sink": streaming_jobs.dated_file_sink,
    "running_sum_streaming": warehouse_streams.running_sum_streaming,
    "unique_visitor_streaming": warehouse_streams.unique_visitor_streaming,
    "traffic_dashboard_streaming": warehouse_streams.traffic_dashboard_streaming,
    "brand_sales_streaming": warehouse_streams.brand_sales_streaming,
    "order_payment_timeout_streaming": order_streams.order_payment_timeout_streaming,
    "bounce_detail_streaming": bounce_streams.bounce_detail_streaming,
    "late_data_classify_streaming": arrivals.late_data_classify_streaming,
    "expiring_value_counts_streaming": stateful.expiring_value_counts_streaming,
    "session_window_count_streaming": session_streams.session_window_count_streaming,
    "dynamic_session_window_streaming": session_streams.dynamic_session_window_streaming,
    "sensor_alarm_streaming": session_streams.sensor_alarm_streaming,
    "open_carts_streaming": upserts.open_carts_streaming,
    "keyword_segmentation_dictionary": traffic.keyword_segmentation_dictionary,
    "quarantined_sensor_lines": sensors.quarantined_lines,
    "dirty_logs": logs.dirty_logs,
    "segy_rejects": seismic.segy_rejects,
    "interval_join_on_time": sensors.interval_join_on_time,
    "late_data_window_counts": sensors.late_data_window_counts,
    "business_table_history": dimensions.business_table_history,
    "order_lifecycle": reports.order_lifecycle,
    "province_order_window": reports.province_order_window,
    "product_conversion": reports.product_conversion,
    "visitor_retention": reports.visitor_retention,
    "similar_items": clicks.similar_items,
    "window_count_refires": sensors.window_count_refires,
    "warehouse_daily_load": warehouse.warehouse_daily_load,
}
