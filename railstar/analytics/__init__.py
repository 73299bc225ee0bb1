"""Reports, audits and models over the schedules and the star schema."""
