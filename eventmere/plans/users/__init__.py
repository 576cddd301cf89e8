"""User behaviour analytics: activity, sessions, funnels, cohorts and traffic."""
