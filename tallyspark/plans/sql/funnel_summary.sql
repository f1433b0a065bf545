-- The funnel step table with percentages as one-decimal text.
WITH f AS {{onboarding_funnel_report}}
SELECT step_index, step, users,
       CASE WHEN overall_pct IS NOT NULL THEN printf('%.1f%%', round_even(overall_pct * 10, 0) / 10) END AS overall,
       CASE WHEN step_pct IS NOT NULL THEN printf('%.1f%%', round_even(step_pct * 10, 0) / 10) END AS step_conversion
FROM f
