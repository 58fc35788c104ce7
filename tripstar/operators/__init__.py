"""DataFrame -> DataFrame operators: cleaning, star schema, marts, zone analytics, checks, audits."""
