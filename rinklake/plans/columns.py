"""Column maps of the typed hockey tables.

Each list gives, in table order, the output column, the camelCase JSON path
it is read from (case-sensitive) and its kind.  Paths are relative to one
element of a collection response (games, teams, seasons) or to one
play-by-play document (plays and roster spots).
"""

from __future__ import annotations

from rinklake.functions.spec import Field

AUDIT_COLUMNS = ["create_dtm", "update_dtm"]

# Games: one element of the games collection's data array.
GAME_FIELDS = [
    Field("game_id", "id"),
    Field("season_id", "season"),
    Field("eastern_start_dtm", "easternStartTime", "ts"),
    Field("game_date", "gameDate", "date"),
    Field("game_num", "gameNumber"),
    Field("game_state_id", "gameStateId"),
    Field("game_scheduled_state_id", "gameScheduleStateId"),
    Field("game_type", "gameType"),
    Field("period", "period"),
    Field("home_score", "homeScore"),
    Field("home_team_id", "homeTeamId"),
    Field("visiting_score", "visitingScore"),
    Field("visiting_team_id", "visitingTeamId"),
]

# Teams: one element of the team collection's data array.
TEAM_FIELDS = [
    Field("team_id", "id"),
    Field("team_name", "fullName", "text"),
    Field("franchise_id", "franchiseId"),
    Field("league_id", "leagueId"),
    Field("team_raw_tricode", "rawTricode", "text"),
    Field("team_tricode", "triCode", "text"),
]

# Seasons: one element of the season collection's data array.  Two column
# names keep their historical spelling (presason_, _in_us) because they are
# the table's interface; preseasonStartdate has a lower-case d in the API.
SEASON_FIELDS = [
    Field("season_id", "id"),
    Field("formatted_season_id", "formattedSeasonId", "text"),
    Field("all_star_game_in_use", "allStarGameInUse"),
    Field("conferences_in_use", "conferencesInUse"),
    Field("divisions_in_use", "divisionsInUse"),
    Field("season_end_dtm", "endDate", "ts"),
    Field("entry_draft_in_use", "entryDraftInUse"),
    Field("minimum_playoff_minutes_for_goalie_stats_leaders", "minimumPlayoffMinutesForGoalieStatsLeaders"),
    Field("minimum_regular_games_for_goalie_stats_leaders", "minimumRegularGamesForGoalieStatsLeaders"),
    Field("league_cup_owner", "leagueCupOwner"),
    Field("num_of_games", "numberOfGames"),
    Field("olympics_participation", "olympicsParticipation"),
    Field("point_for_ot_loss_in_us", "pointForOTLossInUse"),
    Field("presason_start_dtm", "preseasonStartdate", "ts"),
    Field("regular_season_end_dtm", "regularSeasonEndDate", "ts"),
    Field("row_in_use", "rowInUse"),
    Field("season_ordinal_num", "seasonOrdinal"),
    Field("season_start_dtm", "startDate", "ts"),
    Field("supplemental_draft_in_use", "supplementalDraftInUse"),
    Field("ties_in_use", "tiesInUse"),
    Field("total_playoff_games", "totalPlayoffGames"),
    Field("total_regular_season_games", "totalRegularSeasonGames"),
    Field("wildcard_in_use", "wildcardInUse"),
]

# Play-by-play document root fields repeated on every play row.
DOC_ROOT_FIELDS = [
    Field("game_id", "id"),
    Field("period_num", "periodDescriptor.number"),
    Field("ot_periods", "periodDescriptor.otPeriods"),
    Field("period_type", "periodDescriptor.periodType", "text"),
]

# One element of a document's plays array.
PLAY_FIELDS = [
    Field("play_sort_order", "sortOrder"),
    Field("play_time_in_period", "timeInPeriod", "text"),
    Field("play_period_num", "periodDescriptor.number"),
    Field("play_ot_periods", "periodDescriptor.otPeriods"),
    Field("play_period_type", "periodDescriptor.periodType", "text"),
    Field("play_type_code", "typeCode"),
    Field("play_home_team_defending_side", "homeTeamDefendingSide", "text"),
    Field("play_type_description_key", "typeDescKey", "text"),
    Field("play_situation_code", "situationCode"),
    Field("play_event_id", "eventId"),
    Field("play_time_remaining", "timeRemaining", "text"),
    Field("play_detail_away_shots_on_goal", "details.awaySOG"),
    Field("play_detail_home_shots_on_goal", "details.homeSOG"),
    Field("play_detail_committed_by_player_id", "details.committedByPlayerId"),
    Field("play_detail_assist1_player_id", "details.assist1PlayerId"),
    Field("play_detail_assist2_player_id", "details.assist2PlayerId"),
    Field("play_detail_description_key", "details.descKey", "text"),
    Field("play_detail_reason", "details.reason", "text"),
    Field("play_detail_away_score", "details.awayScore"),
    Field("play_detail_home_score", "details.homeScore"),
    Field("play_detail_event_owner_team_id", "details.eventOwnerTeamId"),
    Field("play_detail_assist1_player_total", "details.assist1PlayerTotal"),
    Field("play_detail_assist2_player_total", "details.assist2PlayerTotal"),
    Field("play_detail_hitting_player_id", "details.hittingPlayerId"),
    Field("play_detail_hittee_player_id", "details.hitteePlayerId"),
    Field("play_detail_secondary_reason", "details.secondaryReason", "text"),
    Field("play_detail_player_id", "details.playerId"),
    Field("play_detail_duration", "details.duration"),
    Field("play_detail_goalie_in_net_id", "details.goalieInNetId"),
    Field("play_detail_drawn_by_player_id", "details.drawnByPlayerId"),
    Field("play_detail_winning_player_id", "details.winningPlayerId"),
    Field("play_detail_losing_player_id", "details.losingPlayerId"),
    Field("play_detail_x_coordinate", "details.xCoord"),
    Field("play_detail_y_coordinate", "details.yCoord"),
    Field("play_detail_served_by_player_id", "details.servedByPlayerId"),
    Field("play_detail_type_code", "details.typeCode", "text"),
    Field("play_detail_shooting_player_id", "details.shootingPlayerId"),
    Field("play_detail_scoring_player_id", "details.scoringPlayerId"),
    Field("play_detail_scoring_player_total", "details.scoringPlayerTotal"),
    Field("play_detail_shot_type", "details.shotType", "text"),
    Field("play_detail_zone_code", "details.zoneCode", "text"),
]

# Detail keys the play table maps; any other key in details is unmapped.
MAPPED_DETAIL_KEYS = [f.path.split(".", 1)[1] for f in PLAY_FIELDS if f.path.startswith("details.")]

# One element of a document's rosterSpots array.
ROSTER_FIELDS = [
    Field("player_id", "playerId"),
    Field("player_first_name", "firstName.default", "text"),
    Field("player_headshot", "headshot", "text"),
    Field("player_last_name", "lastName.default", "text"),
    Field("player_position_code", "positionCode", "text"),
    Field("player_sweater_number", "sweaterNumber"),
    Field("team_id", "teamId"),
]

GAME_COLUMNS = [f.name for f in GAME_FIELDS] + AUDIT_COLUMNS
TEAM_COLUMNS = [f.name for f in TEAM_FIELDS] + AUDIT_COLUMNS
SEASON_COLUMNS = [f.name for f in SEASON_FIELDS] + AUDIT_COLUMNS
PLAY_COLUMNS = [f.name for f in DOC_ROOT_FIELDS] + [f.name for f in PLAY_FIELDS] + AUDIT_COLUMNS
ROSTER_COLUMNS = ["game_id"] + [f.name for f in ROSTER_FIELDS] + AUDIT_COLUMNS

# The integer game fields a collection response should send as JSON numbers.
GAME_INTEGER_KEYS = [
    "id",
    "season",
    "gameNumber",
    "gameType",
    "gameStateId",
    "gameScheduleStateId",
    "period",
    "homeTeamId",
    "homeScore",
    "visitingTeamId",
    "visitingScore",
]
