SELECT league, season, team,
       a.players_used AS players_used_, if(isfinite(a.age), a.age, NULL) AS age_,
       if(isfinite(a.poss), a.poss, NULL) AS poss_,
       a.playing_time.mp AS playing_time_mp, a.playing_time.minutes AS playing_time_minutes,
       a.performance.gls AS performance_gls, a.performance.ast AS performance_ast, a.url AS url_,
       b.players_used AS players_used__shooting, b.standard.gls AS standard_gls, b.standard.sh AS shots,
       b.standard.sot AS sot, if(isfinite(b.standard.dist), b.standard.dist, NULL) AS standard_dist,
       c.players_used AS players_used__pass, c.total.cmp AS cmp, c.total.att AS total_att, c.prgp AS prgp_,
       d.players_used AS players_used__poss, if(isfinite(d.poss), d.poss, NULL) AS poss__poss,
       d.carries.carries AS carries_carries, d.carries.prgc AS prgc, d.carries.cpa AS cpa,
       e.players_used AS players_used__defense, e.tackles.tkl AS tackles, e.tackles.tklw AS tackles_win,
       e.tackles.def_3rd AS tackles_def_3rd, e.tackles.mid_3rd AS tackles_mid_3rd,
       e.tackles.att_3rd AS tackles_att_3rd, e.challenges.tkl AS challenges_tkl, e.challenges.att AS challenges_att,
       if(isfinite(e.challenges.tkl_pct), e.challenges.tkl_pct, NULL) AS challenges_tkl_pct,
       e.blocks.blocks AS blocks, e.blocks.sh AS blocks_sh,
       e.interceptions AS interceptions_, e.clr AS clr_, e.err AS err_
FROM stats_standard a
LEFT JOIN stats_shooting b USING (league, season, team)
LEFT JOIN stats_passing c USING (league, season, team)
LEFT JOIN stats_possession d USING (league, season, team)
LEFT JOIN stats_defense e USING (league, season, team)
WHERE team IS NOT NULL
