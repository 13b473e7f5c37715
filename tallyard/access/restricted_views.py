"""Views that expose a subset of student and employee data to users with restricted access."""

from __future__ import annotations

from tallyard.access.principals import PUBLIC
from tallyard.model.tables import (
    DEPARTMENTS,
    EMPLOYEES,
    GRANT_LOG,
    ROLE_MEMBERS,
    STUDENTS,
)
from tallyard.operators.views import ColumnView
from tallyard.sources.catalog import View
from tallyard.sources.dataset import Dataset

ADDRESS_COLUMNS = ("address",)
SALARY_STATISTICS = (
    "avg(salary) AS avg_salary",
    "max(salary) AS max_salary",
    "min(salary) AS min_salary",
)

STUDENT_ADDRESS = View(
    "student_address",
    [STUDENTS],
    f"SELECT {', '.join(ADDRESS_COLUMNS)} FROM {{students}}",
)

# Each user's own employee records. Filter on user_name to get a single user's rows.
EMPLOYEE_OWN = View(
    "employee_own",
    [EMPLOYEES, GRANT_LOG, ROLE_MEMBERS],
    f"""SELECT name AS user_name, eno, age, job, salary, dno FROM {{employees}} SEMI JOIN (
            SELECT principal FROM (
                SELECT grantee AS principal, false AS is_role FROM {{grant_log}}
                UNION ALL SELECT member, false FROM {{role_members}}
                UNION ALL SELECT role_name, true FROM {{role_members}})
            WHERE principal <> '{PUBLIC}' GROUP BY principal HAVING NOT bool_or(is_role)
        ) ON name <=> principal""",
)

JOB_SALARY = View(
    "job_salary",
    [EMPLOYEES],
    f"SELECT job, {', '.join(SALARY_STATISTICS)} FROM {{employees}} GROUP BY job",
)

# Salary statistics for each department with employees. Exposes the department name, not its number.
DEPARTMENT_SALARY = View(
    "department_salary",
    [EMPLOYEES, DEPARTMENTS],
    f"""SELECT name, avg_salary, max_salary, min_salary FROM {{departments}}
        JOIN (SELECT dno, {', '.join(SALARY_STATISTICS)} FROM {{employees}} GROUP BY dno) USING (dno)""",
)


def define_student_address(dataset: Dataset) -> ColumnView:
    """Define the address-only student view and return it as an updatable view."""
    STUDENT_ADDRESS.define(dataset)
    return ColumnView(dataset[STUDENTS], ADDRESS_COLUMNS)
