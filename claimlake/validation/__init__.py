"""Row-level validation: rules, quarantine handling, and jobs that split a feed into valid and rejected claims."""
