"""The claims lake: a versioned table partitioned by line of business and accident year, its jobs and audits."""
