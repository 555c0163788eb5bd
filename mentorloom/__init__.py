"""mentorloom: Spark jobs for a skills, courses, jobs and mentoring platform.

Reports, catalogs, search, recommendations, conversation summaries,
integrity audits and validated bulk changes, each computed for every user at
once as a DataFrame plan.
"""

__version__ = "0.1.0"
