"""DataFrame plans: the star build, reports, analytics and refresh jobs."""
