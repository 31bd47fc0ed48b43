"""Reports and jobs, organized by domain.

In each package, `queries` defines the queries that can be run by name against a warehouse directory, and `sql/`
specifies their results in plain DuckDB SQL. An optional `steps` module exposes the intermediate stages of the
package's jobs in the same way, for tracing a metric back to its source rows.
"""
