"""Every report over a table folder has its promised columns and types."""

import pytest
from compare import data_dir

from shoplytics.plans import table_reports

REVENUE = "order_date:date,order_status:string,total_amount:double,total_orders:bigint"
ORDERS = "order_id:bigint,order_date:timestamp_ntz,order_customer_id:bigint,order_status:string"
ITEMS = ("order_item_id:bigint,order_item_order_id:bigint,order_item_product_id:bigint,order_item_quantity:int,"
         "order_item_subtotal:decimal(18,2),order_item_product_price:decimal(18,2)")
PRICES = "product_category_id:int,max_price:double,tot_products:bigint,avg_price:double,min_price:double"
LINES = "report:string,line_no:bigint,line:string"
PERIOD_COUNTS = "period:string,period_orders:bigint,order_status:string,order_count:bigint"

COLUMNS = {
    "load_shop_orders": ORDERS,
    "load_order_items": ITEMS,
    "parse_order_lines": ORDERS,
    "quarantine_order_lines": "value:string,reason:string",
    "parse_product_lines": "product_id:bigint,product_category_id:int,product_name:string,product_description:string,"
                           "product_price:decimal(18,2),product_image:string",
    "quarantine_product_lines": "value:string,reason:string",
    "order_count": "order_count:bigint",
    "order_status_counts": "order_status:string,order_count:bigint",
    "daily_status_counts": "order_date:timestamp_ntz,period_orders:bigint,order_status:string,order_count:bigint",
    "monthly_status_counts": PERIOD_COUNTS,
    "yearly_status_counts": PERIOD_COUNTS,
    "order_report_lines": LINES,
    "order_text_status_reports": LINES,
    "orders_with_items": "order_id:bigint,order_date:timestamp_ntz,order_customer_id:bigint,order_status:string,"
                         "order_item_id:bigint,order_item_product_id:bigint,order_item_quantity:int,"
                         "order_item_subtotal:decimal(18,2),order_item_product_price:decimal(18,2)",
    "orders_without_items": "order_id:bigint,order_date:timestamp_ntz,order_status:string",
    "orphan_order_items": "order_item_id:bigint,order_item_order_id:bigint,order_item_subtotal:decimal(18,2)",
    "repeated_key_report": "table_name:string,key_value:bigint,copies:bigint",
    "daily_revenue": REVENUE,
    "daily_revenue_sql": "order_formatted_date:date,order_status:string,total_amount:decimal(10,2),total_orders:bigint",
    "revenue_by_timestamp": "order_date:timestamp_ntz,order_status:string,order_total:double,order_id_total:bigint",
    "daily_revenue_top": REVENUE,
    "monthly_revenue": "order_month:string,order_status:string,total_amount:double,total_orders:bigint,"
                       "month_amount:double,month_orders:bigint",
    "yearly_revenue": "order_year:string,order_status:string,total_amount:double,total_orders:bigint,"
                      "year_amount:double,year_orders:bigint",
    "daily_revenue_distinct_rows": REVENUE,
    "daily_revenue_text_orders": REVENUE,
    "approx_daily_distinct_orders": "order_date:date,order_status:string,approx_orders:bigint",
    "category_price_stats": PRICES,
    "category_price_stats_sql": "product_category_id:int,maximum_price:double,total_products:bigint,"
                                "average_price:decimal(10,2),minimum_price:double",
    "category_price_stats_rows": PRICES,
    "approx_category_distinct_products": "product_category_id:int,approx_products:bigint",
    "export_daily_revenue_csv": "line_no:bigint,value:string",
    "export_revenue_parquet_gzip": REVENUE,
    "export_revenue_parquet_snappy": REVENUE,
    "export_price_stats_parquet_snappy": PRICES,
    "order_revenue_reports_export": REVENUE,
    "product_price_stats_export": PRICES,
    "customer_revenue": "order_customer_id:bigint,total_amount:double,total_orders:bigint",
    "product_revenue": "product_id:bigint,product_category_id:int,product_name:string,units:bigint,total_amount:double,"
                       "total_orders:bigint",
    "category_monthly_revenue": "order_month:string,product_category_id:int,units:bigint,total_amount:double,"
                                "total_orders:bigint",
    "subtotal_mismatch_items": "order_item_id:bigint,order_item_order_id:bigint,order_item_quantity:int,"
                               "order_item_subtotal:decimal(18,2),order_item_product_price:decimal(18,2),"
                               "expected_subtotal:decimal(18,2),difference:decimal(18,2)",
    "late_orders": "order_id:bigint,order_date:timestamp_ntz,order_status:string,order_block:bigint,days_late:double",
    "reconcile_order_exports": "order_id:bigint,difference:string",
    "load_sales_table": "order_item_id:bigint,order_id:bigint,order_date:timestamp_ntz,order_customer_id:bigint,"
                        "order_status:string,order_item_product_id:bigint,product_category_id:int,product_name:string,"
                        "order_item_quantity:int,order_item_subtotal:decimal(18,2),order_item_product_price:decimal(18,2)",
    "load_product_catalogue": "product_id:bigint,product_category_id:int,product_name:string,product_description:string,"
                              "product_price:decimal(18,2),product_image:string",
    "sales_price_drift": "product_id:bigint,order_month:string,catalogue_price:decimal(18,2),item_lines:bigint,"
                         "drifted_lines:bigint,min_paid_price:decimal(18,2),max_paid_price:decimal(18,2),"
                         "mean_paid_price:double",
    "revenue_restatements": "order_month:string,known_month:string,added_amount:double,known_amount:double",
    "order_export_lag": "feed:string,order_month:string,order_status:string,row_count:bigint,median_lag_hours:double,"
                        "p90_lag_hours:double,p99_lag_hours:double,max_lag_hours:double",
    "forecast_product_demand": "product_id:bigint,forecast_month:string,expected_units:double",
    "customer_segments": "order_customer_id:bigint,last_order_date:date,total_orders:bigint,total_amount:double,"
                         "recency_score:int,frequency_score:int,amount_score:int",
    "customer_retention": "cohort_month:string,months_later:int,active_customers:bigint,cohort_customers:bigint,"
                          "retention:double",
    "products_bought_together": "product_id_a:bigint,product_id_b:bigint,orders_together:bigint,orders_a:bigint,"
                                "orders_b:bigint,lift:double",
    "recommend_products": "order_customer_id:bigint,rank:int,product_id:bigint,score:double",
}


def shape(df):
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_report_columns(spark, name):
    assert shape(getattr(table_reports, name)(spark, data_dir("sf0.001"))) == COLUMNS[name]
