WITH detected AS ${detected:readings}, judged AS ${marked:detected}
SELECT marked_activity, activity, count(*) AS window_count,
       count(*) / sum(count(*)) OVER (PARTITION BY marked_activity) AS share
FROM ${labelled:judged}
GROUP BY marked_activity, activity
