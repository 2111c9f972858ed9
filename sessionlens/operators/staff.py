"""Relational reports over the staff, department and salary-grade tables.

Semi/anti/outer joins, a strict band join, grouped counts and lists, text
pattern flags, exact decimal projections and a sorted top-n. All joins are by key, so Spark
broadcasts a small side and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.tables import read_table

STAFF_COLUMNS = ["empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno"]

# Labels of the headcount report: "many people" for 5 or more, else "few people".
LARGE_GROUP_LABEL = "人数较多"
SMALL_GROUP_LABEL = "人数较少"
LARGE_GROUP_MIN = 5
# Labels of the commission flag: "has bonus" and "no bonus".
HAS_BONUS_LABEL = "有奖金"
NO_BONUS_LABEL = "没有奖金"


def _staff(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staff")


def _departments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "departments")


def _grades(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "salary_grades")


def semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Staff who belong to a known department (each staff row once)."""
    return _staff(spark, folder).join(_departments(spark, folder).select("deptno"), "deptno", "left_semi") \
        .select(*STAFF_COLUMNS)


def anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Staff whose department is missing, NULL department included."""
    return _staff(spark, folder).join(_departments(spark, folder).select("deptno"), "deptno", "left_anti") \
        .select(*STAFF_COLUMNS)


def with_departments(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Every staff row with its department's name and location where known."""
    dims = departments.select("deptno", "dname", "loc")
    return staff.join(dims, "deptno", "left").select(*STAFF_COLUMNS, "dname", "loc")


def broadcast_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee with department name and location (NULL when unknown)."""
    return with_departments(_staff(spark, folder), _departments(spark, folder))


def salary_bin(sal: Column) -> Column:
    """Salaries by eighths of a doubling: never falling with ``sal``, and few whatever the amounts."""
    return F.floor(F.log2(F.greatest(sal, F.lit(1.0))) * 8).cast("int")


def grade_band(staff: DataFrame, grades: DataFrame) -> DataFrame:
    """Join each salary to the grade with ``losal < sal < hisal`` (both bounds strict).

    Salaries and bands meet on the bins they touch, so tables of any size
    join by key; the exact test follows.
    """
    bins = F.sequence(salary_bin(F.col("losal")), salary_bin(F.col("hisal")))
    bands = grades.where("losal < hisal").select("grade", "losal", "hisal", F.explode(bins).alias("_bin"))
    placed = staff.where("sal is not null").withColumn("_bin", salary_bin(F.col("sal")))
    return placed.join(bands, "_bin").where("sal > losal and sal < hisal").drop("_bin", "losal", "hisal")


def band_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's salary grade; bound or gap salaries get no row."""
    return grade_band(_staff(spark, folder), _grades(spark, folder)).select("empno", "ename", "sal", "grade")


def bonus_label():
    return F.when(F.col("comm").isNotNull(), F.lit(HAS_BONUS_LABEL)).otherwise(F.lit(NO_BONUS_LABEL))


def graded_staff_report(spark: SparkSession, folder: str, job: str = "clerk", deptno: int = 10) -> DataFrame:
    """Graded report of one department's staff with one job, with commission label."""
    staff = with_departments(_staff(spark, folder), _departments(spark, folder))
    labelled = staff.withColumn("bonus_label", bonus_label()).where(F.col("job") == F.lit(job))
    graded = grade_band(labelled, _grades(spark, folder)).where(F.col("deptno") == F.lit(deptno))
    return graded.select("empno", "ename", "sal", "grade", "deptno", "dname", "bonus_label")


def group_count_label(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount per department (NULL its own group), labelled large or small."""
    counts = _staff(spark, folder).groupBy("deptno").agg(F.count(F.lit(1)).alias("staff_count"))
    label = F.when(F.col("staff_count") >= LARGE_GROUP_MIN, F.lit(LARGE_GROUP_LABEL)) \
        .otherwise(F.lit(SMALL_GROUP_LABEL))
    return counts.select("deptno", "staff_count", label.alias("size_label"))


def group_collect_list(spark: SparkSession, folder: str) -> DataFrame:
    """All names of each department, duplicates kept, sorted by code point.

    The output row holds the whole group by definition; collect_list is
    combined map-side so only partial lists cross the shuffle.
    """
    return _staff(spark, folder).groupBy("deptno").agg(F.array_sort(F.collect_list("ename")).alias("names"))


def group_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct job texts per department."""
    return _staff(spark, folder).groupBy("deptno").agg(F.count_distinct("job").alias("job_count"))


def filter_equals_project(spark: SparkSession, folder: str, job: str = "clerk") -> DataFrame:
    """Staff whose job equals ``job`` exactly: number, name and department."""
    return _staff(spark, folder).where(F.col("job") == F.lit(job)).select("empno", "ename", "deptno")


def filter_column_compare(spark: SparkSession, folder: str, factor: float = 0.6) -> DataFrame:
    """Staff whose commission exceeds ``factor`` times their salary."""
    return _staff(spark, folder).where(F.col("comm") > F.col("sal") * F.lit(factor))


def filter_like(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive name flags: contains A, starts with A/B/S, lacks lower-case r."""
    name = F.col("ename")
    return _staff(spark, folder).select(
        "empno", "ename",
        name.like("%A%").alias("has_a"),
        (name.like("A%") | name.like("B%") | name.like("S%")).alias("starts_abs"),
        (~name.like("%r%")).alias("lacks_r"),
    )


def filter_length(spark: SparkSession, folder: str, n: int = 7) -> DataFrame:
    """Staff whose name has exactly ``n`` characters (code points)."""
    return _staff(spark, folder).where(F.char_length("ename") == F.lit(n))


def project_decimal_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Daily salary: monthly salary / 30, rounded half up to decimal(10,2) in decimal arithmetic."""
    daily = (F.col("sal").cast("decimal(28,8)") / F.lit(30)).try_cast("decimal(10,2)")
    return _staff(spark, folder).select("empno", F.col("ename").alias("name"), daily.alias("daily_sal"))


def project_null_default(spark: SparkSession, folder: str) -> DataFrame:
    """Commission as whole-number text, missing commission shown as 0."""
    whole = F.coalesce(F.col("comm"), F.lit(0.0)).try_cast("decimal(10,0)").cast("string")
    return _staff(spark, folder).select("empno", F.col("ename").alias("name"), whole.alias("comm_text"))


def project_null_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Label each employee by whether a commission is recorded (zero counts)."""
    return _staff(spark, folder).select("empno", "ename", "comm", bonus_label().alias("bonus_label"))


def sort_limit(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """First ``n`` employees by salary ascending (NULL first), then number, with positions.

    ``orderBy + limit`` is a distributed top-n; the position window then runs
    over at most ``n`` rows.
    """
    top = _staff(spark, folder).orderBy(F.asc_nulls_first("sal"), F.asc("empno")).limit(n)
    w = Window.orderBy(F.asc_nulls_first("sal"), F.asc("empno"))
    return top.select(F.row_number().over(w).alias("position"), "empno", "ename", "sal")


# DuckDB statements for cross-checking the jobs above.
_COLS = ", ".join(STAFF_COLUMNS)
SEMI_JOIN_SQL = f"SELECT {_COLS} FROM staff WHERE deptno IN (SELECT deptno FROM departments)"
ANTI_JOIN_SQL = (f"SELECT {_COLS} FROM staff s WHERE NOT EXISTS "
                 f"(SELECT 1 FROM departments d WHERE d.deptno = s.deptno)")
BROADCAST_LEFT_JOIN_SQL = (f"SELECT {', '.join('s.' + c for c in STAFF_COLUMNS)}, d.dname, d.loc "
                           f"FROM staff s LEFT JOIN departments d ON s.deptno = d.deptno")
BAND_JOIN_SQL = ("SELECT s.empno, s.ename, s.sal, g.grade FROM staff s JOIN salary_grades g "
                 "ON s.sal > g.losal AND s.sal < g.hisal")
GRADED_STAFF_REPORT_SQL = f"""
SELECT s.empno, s.ename, s.sal, g.grade, s.deptno, d.dname,
  CASE WHEN s.comm IS NOT NULL THEN '{HAS_BONUS_LABEL}' ELSE '{NO_BONUS_LABEL}' END AS bonus_label
FROM staff s LEFT JOIN departments d ON s.deptno = d.deptno
JOIN salary_grades g ON s.sal > g.losal AND s.sal < g.hisal
WHERE s.job = 'clerk' AND s.deptno = 10
"""
GROUP_COUNT_LABEL_SQL = f"""
SELECT deptno, count(*) AS staff_count,
  CASE WHEN count(*) >= {LARGE_GROUP_MIN} THEN '{LARGE_GROUP_LABEL}' ELSE '{SMALL_GROUP_LABEL}' END AS size_label
FROM staff GROUP BY deptno
"""
GROUP_COLLECT_LIST_SQL = "SELECT deptno, list_sort(list(ename)) AS names FROM staff GROUP BY deptno"
GROUP_COUNT_DISTINCT_SQL = "SELECT deptno, count(DISTINCT job) AS job_count FROM staff GROUP BY deptno"
FILTER_EQUALS_PROJECT_SQL = "SELECT empno, ename, deptno FROM staff WHERE job = 'clerk'"
FILTER_COLUMN_COMPARE_SQL = f"SELECT {_COLS} FROM staff WHERE comm > sal * 0.6"
FILTER_LIKE_SQL = """
SELECT empno, ename, ename LIKE '%A%' AS has_a,
  (ename LIKE 'A%' OR ename LIKE 'B%' OR ename LIKE 'S%') AS starts_abs, NOT (ename LIKE '%r%') AS lacks_r
FROM staff
"""
FILTER_LENGTH_SQL = f"SELECT {_COLS} FROM staff WHERE length(ename) = 7"
# Salaries carry whole cents; half-up division by 30 is done on integer cents.
PROJECT_DECIMAL_RATE_SQL = """
SELECT empno, ename AS name,
  CAST(CAST((2 * CAST(round(CAST(sal AS DECIMAL(18,2)) * 100) AS BIGINT) + 30) // 60 AS DECIMAL(12,0))
       * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) AS daily_sal
FROM staff
"""
PROJECT_NULL_DEFAULT_SQL = """
SELECT empno, ename AS name, CAST(CAST(coalesce(comm, 0) AS DECIMAL(10,0)) AS VARCHAR) AS comm_text FROM staff
"""
PROJECT_NULL_FLAG_SQL = f"""
SELECT empno, ename, comm,
  CASE WHEN comm IS NOT NULL THEN '{HAS_BONUS_LABEL}' ELSE '{NO_BONUS_LABEL}' END AS bonus_label
FROM staff
"""
SORT_LIMIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sal ASC NULLS FIRST, empno) AS INTEGER) AS position, empno, ename, sal
FROM staff ORDER BY sal ASC NULLS FIRST, empno LIMIT 20
"""
