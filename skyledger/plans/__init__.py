"""Jobs: functions of (spark, root) that read the raw tables under ``root`` and
return the result DataFrame of one report, dataset or model step."""
