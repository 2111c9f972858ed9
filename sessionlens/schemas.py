"""Declared schemas of the input tables and the normalized action table."""

from pyspark.sql import types as T

VISIT_ACTIONS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
])

NORMALIZED_ACTIONS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.TimestampNTZType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.ArrayType(T.LongType())),
    T.StructField("order_product_ids", T.ArrayType(T.LongType())),
    T.StructField("pay_category_ids", T.ArrayType(T.LongType())),
    T.StructField("pay_product_ids", T.ArrayType(T.LongType())),
])

USER_PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("sex", T.StringType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

ANALYSIS_TASKS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("create_time", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("finish_time", T.StringType()),
    T.StructField("task_type", T.StringType()),
    T.StructField("task_status", T.StringType()),
    T.StructField("task_param", T.StringType()),
])

GUARANTEE_EDGES = T.StructType([
    T.StructField("src_code", T.LongType()),
    T.StructField("src_name", T.StringType()),
    T.StructField("dst_code", T.LongType()),
    T.StructField("dst_name", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])

ACCOUNT_LEDGER = T.StructType([
    T.StructField("org_no", T.StringType()),
    T.StructField("hqckzh", T.StringType()),
    T.StructField("jdbz", T.StringType()),
    T.StructField("jyje", T.DoubleType()),
    T.StructField("zhye", T.DoubleType()),
    T.StructField("hxjyrq", T.StringType()),
    T.StructField("hxjysj", T.StringType()),
])

ACCOUNT_WIDE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("unified_code", T.StringType()),
    T.StructField("org_no", T.StringType()),
    T.StructField("zhmc", T.StringType()),
    T.StructField("hqckzh", T.StringType()),
    T.StructField("yxjgmc", T.StringType()),
])

STAFF = T.StructType([
    T.StructField("empno", T.LongType()),
    T.StructField("ename", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("mgr", T.LongType()),
    T.StructField("hiredate", T.DateType()),
    T.StructField("sal", T.DoubleType()),
    T.StructField("comm", T.DoubleType()),
    T.StructField("deptno", T.LongType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("deptno", T.LongType()),
    T.StructField("dname", T.StringType()),
    T.StructField("loc", T.StringType()),
])

SALARY_GRADES = T.StructType([
    T.StructField("grade", T.IntegerType()),
    T.StructField("losal", T.DoubleType()),
    T.StructField("hisal", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "visit_actions": VISIT_ACTIONS,
    "user_profiles": USER_PROFILES,
    "product_catalog": PRODUCT_CATALOG,
    "analysis_tasks": ANALYSIS_TASKS,
    "report_tasks": ANALYSIS_TASKS,
    "guarantee_edges": GUARANTEE_EDGES,
    "account_ledger": ACCOUNT_LEDGER,
    "account_wide": ACCOUNT_WIDE,
    "staff": STAFF,
    "departments": DEPARTMENTS,
    "salary_grades": SALARY_GRADES,
}
